from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.llm.corpus import read_table
from orderlake.sources.scratch import materialize
from tests.llm.support import make_documents_df, apply_random_edits, generate_text
from tests.support import collect_rows

EXTRA_COLUMNS = "lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    footer = "\n".join(generate_text(n, 20) for n in (501, 502, 503))
    texts = {n: generate_text(n, 200) for n in range(12)} | {
        None: generate_text(99, 50_000)
    }
    texts |= {20: None, 21: "", 22: "12 34"}
    texts |= {
        30: f"{generate_text(30, 200)}\n{footer}",
        31: f"{generate_text(31, 200)}\n{footer}",
        32: footer,
    }
    texts |= {40: texts[1], 41: apply_random_edits(texts[2], 2, 1)}
    texts |= {
        50: f"{generate_text(50, 99)} {apply_random_edits(BENCHMARK_ITEM, 3, 1).upper()} {generate_text(51, 99)}"
    }
    rows = [(n, text, "aa", "xyz"[(n or 0) % 3], None) for n, text in texts.items()]
    docs = make_documents_df(
        spark,
        [*rows, rows[0], (60, generate_text(60, 200), None, None, None)],
        EXTRA_COLUMNS,
    )
    columns, dropped_by_stage = docs.columns, {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        dropped_by_stage[name] = set(
            input_counts - Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
        )
    assert dropped_by_stage == {
        "language_id": {20, 21, 22},
        "line_dedup": {32},
        "near_dedup": {0, 40, 41},
        "decontamination": {50},
    }
    expected_text = generate_text(31, 200)
    assert collect_rows(docs.where("doc_id = 31"), "text", "n_chars") == [
        (expected_text, len(expected_text))
    ]

    mixed_df = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed_df.columns == [*columns, "copy_no"]
    assert sorted(collect_rows(mixed_df.where("doc_id = 60"), "copy_no")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, make_documents_df(spark, [], EXTRA_COLUMNS), folder).collect()
            == []
        )


def test_pipeline_deduplicates_decontaminates_and_mixes_sample_corpus(spark, corpus):
    items = [
        text for (text,) in collect_rows(read_table(spark, corpus, "benchmark"), "text")
    ]
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert mixed_df.columns == [
        *read_table(spark, corpus, "documents").columns,
        "copy_no",
    ]
    texts = [text for (text,) in collect_rows(mixed_df.where("copy_no = 1"), "text")]
    assert 500 < len(texts) == len(set(texts))
    assert not any(item in text for item in items for text in texts)
