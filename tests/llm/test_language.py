import zlib

import numpy as np
import pytest

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    filter_by_language_score,
    select_languages,
)
from tests.llm.support import SYLLABLES, make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    rows += [
        rows[0],
        (None, None, "aa"),
        (7, "12 !!", "letterless"),
        (8, generate_text(8, 50), None),
    ]
    return fit_language_model(make_documents_df(spark, rows, "lang string"))


def identify_languages(spark, model, *texts) -> list:
    docs = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    return [row[0] for row in docs.select(model.identify("text")).collect()]


def test_identifies_held_out_documents_in_sample_corpus(spark, corpus):
    true_langs = dict(
        collect_rows(read_table(spark, corpus, "documents"), "doc_id", "lang")
    )
    rows = plans.language_id(spark, corpus).collect()
    assert len(rows) == len(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    parts = {
        "bb": generate_text(21, 120, "bb"),
        "aa": generate_text(22, 90, "aa"),
        "cc": generate_text(23, 30, "cc"),
    }
    letter_counts = {lang: len(text.replace(" ", "")) for lang, text in parts.items()}
    mixed, monolingual = identify_languages(
        spark, model, "\n".join(parts.values()), generate_text(24, 200_000).upper()
    )
    assert [entry.lang for entry in mixed.mixture] == ["bb", "aa", "cc"]
    proportions = {
        lang: count / sum(letter_counts.values())
        for lang, count in letter_counts.items()
    }
    assert dict(mixed.mixture) == pytest.approx(proportions, abs=0.01)
    assert mixed.score == pytest.approx(proportions["bb"], abs=0.01)
    assert (monolingual.lang, monolingual.score, len(monolingual.mixture)) == (
        "aa",
        1.0,
        1,
    )


def test_adds_language_only_when_likelihood_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0, -30, -30], [-20, 0, -30]])
    counts = np.array([99, 1])
    assert select_languages(log_likelihoods, counts, penalty=5)[0] == [0, 1]
    assert select_languages(log_likelihoods, counts, penalty=15)[0] == [0]


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    *letterless, unseen = identify_languages(
        spark, model, None, "", " \n", "12 + 3 ™ Ⅳ \u0301", "中"
    )
    assert {(prediction.lang, prediction.score) for prediction in letterless} == {
        ("und", 0.0)
    }
    assert (unseen.lang, unseen.score) == ("aa", pytest.approx(1 / 3, abs=0.05))


def test_filter_keeps_high_confidence_documents_unchanged(spark, model):
    mixed_text = " ".join(generate_text(1, 50, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(31, 9)),
        (1, generate_text(31, 9)),
        (None, generate_text(32, 9)),
        (2, mixed_text),
        (3, None),
    ]
    docs = make_documents_df(spark, rows)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, rows[:3], "doc_id", "text")


def test_empty_model_predicts_undetermined_and_drops_only_letterless_texts(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(spark, model, "words")[0].lang == "und"
    assert_rows_equal(
        filter_by_language_score(make_documents_df(spark, [(1, "a"), (2, "7")]), model),
        [(1,)],
        "doc_id",
    )
    assert empty_df.select(model.identify("text")).collect() == []


def test_rejects_too_many_languages(spark):
    rows = [(n, "a", f"l{n}") for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(make_documents_df(spark, rows, "lang string"))
