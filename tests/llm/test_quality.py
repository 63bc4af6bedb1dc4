import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import plans, quality
from orderlake.llm.corpus import read_table
from orderlake.llm.quality import fit_quality_model
from orderlake.llm.words import split_words
from tests.llm.support import make_documents_df, generate_text, with_colliding_columns
from tests.support import make_df, collect_rows


def generate_training_text(seed: int, num_words: int = 40) -> str:
    """Return clean text for odd seeds and deliberately corrupted text for even seeds."""
    return (
        generate_text(seed, num_words)
        if seed % 2
        else generate_text(seed, num_words).replace(" ", "$$$ ")
    )


def make_labels_df(spark, rows):
    return with_colliding_columns(make_df(spark, "doc_id long, label int", rows))


def score_texts(spark, model, *texts) -> list[float]:
    docs = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    return [row[0] for row in docs.select(model.score("text")).collect()]


def test_held_out_auc_and_accuracy_on_sample_corpus(spark, corpus):
    true_labels = dict(
        collect_rows(read_table(spark, corpus, "labels"), "doc_id", "quality")
    )
    rows = plans.quality_scores(spark, corpus).collect()
    assert len(rows) == 1000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    neg_scores, pos_scores = (
        [row.score for row in held_out if true_labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(np.greater.outer(pos_scores, neg_scores)) > 0.95
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.93
    )


def test_detects_keyword_stuffing_with_unseen_vocabulary(spark):
    def generate_stuffed_text(seed: int, language: str = "aa") -> str:
        return " ".join(
            word for word in generate_text(seed, 8, language).split() for _ in range(5)
        )

    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_stuffed_text(n))
        for n in range(200)
    ]
    model = fit_quality_model(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, n % 2) for n in range(200)]),
    )
    clean_score, stuffed_score = score_texts(
        spark, model, generate_text(999, 40), generate_stuffed_text(999, "cc")
    )
    assert clean_score > 0.9 and stuffed_score < 0.1


def test_training_ignores_partitioning_and_invalid_rows_and_scores_match_softmax(spark):
    rows = [(n, generate_training_text(n)) for n in range(40)]
    labels = [(n, n % 2) for n in range(42)]
    rows += [(40, None), (41, "")]
    model = fit_quality_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    dirty_docs = make_documents_df(
        spark, [*rows, *rows[:9], (None, "x"), (50, "y"), (51, "z")]
    )
    dirty_labels = make_labels_df(
        spark, [*labels, *labels[:5], (None, 1), (50, None), (51, 7), (99, 0)]
    )
    retrained_model = fit_quality_model(dirty_docs.repartition(3), dirty_labels)
    assert np.array_equal(model.embeddings, retrained_model.embeddings)

    texts = [
        generate_training_text(101),
        generate_training_text(102),
        f"{generate_training_text(1)} {generate_training_text(104, 100_000)}",
        "",
    ]
    *scores, null_score = score_texts(spark, model, *texts, None)
    assert scores[0] > 0.9 and max(scores[1:3]) < 0.1 and scores[3] == null_score
    bags = quality._iter_feature_bags(split_words(pa.array(texts)))
    exp_logits = np.exp(
        [
            weights @ model.embeddings[buckets] @ model.output + model.bias
            for buckets, weights in bags
        ]
    )
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5)


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = make_documents_df(
        spark, [(n, "x" * (5000 if n < 5 else 100)) for n in range(50)]
    )
    labels = make_labels_df(spark, [(n, 1) for n in range(50)])
    assert (
        len(
            quality._sample_training_data(
                docs, labels, max_documents=7, max_bytes=4000, seed=0
            )
        )
        == 7
    )
    assert (
        len(
            quality._sample_training_data(
                docs, labels, max_documents=99, max_bytes=1050, seed=0
            )
        )
        == 10
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_texts(spark, model, "some text", None) == [0.5, 0.5]
    assert score_texts(spark, model) == []
