import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.decontamination import (
    MatchConfig,
    find_best_match_end,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def make_benchmark_df(spark, rows):
    return with_colliding_columns(make_df(spark, "item_id long, text string", rows))


def reference_best_match(item: list, words: list) -> tuple[int, int]:
    """Return the edit distance and end position of the best match, using the full DP table."""
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous[i] + (word != item_word),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance_matches_reference(item, words):
    assert find_best_match_end(item, words) == reference_best_match(item, words)


def test_finds_all_matches_within_edit_budget_across_blocks(spark):
    rng = random.Random(6)
    items = [rng.choices("abcd", k=rng.randint(6, 16)) for _ in range(30)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(100)]
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := reference_best_match(item, words))[0] <= len(item) // 4
    ]
    result = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        MatchConfig(error_percent=25, block_bytes=400),
    )
    assert len(expected) > 100
    matches = result.selectExpr("doc_id", "inline(matches)")
    assert_rows_equal(matches, expected, "doc_id", "item_id", "edits", "last_word")


def test_flags_copied_items_in_sample_corpus_with_few_false_positives(spark, corpus):
    items = [
        text for (text,) in collect_rows(read_table(spark, corpus, "benchmark"), "text")
    ]
    docs = collect_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = dict(
        collect_rows(plans.contamination(spark, corpus), "doc_id", "contaminated")
    )
    assert len(flags) == len(docs)
    assert exact_match_ids and all(flags[doc_id] for doc_id in exact_match_ids)
    assert sum(flags.values()) <= len(exact_match_ids) + 3


def test_handles_edge_case_rows(spark, as_if_large):
    item = "Wie groß ist die Summe von 17 und 25 genau?"
    variant = "WIE GROSS,IST die\nsumme  VON 17 plus 25 genau"
    long_text = f"{generate_text(1, 200_000)} {item} {item}"
    rows = [
        (1, variant),
        (1, variant),
        (None, long_text),
        (None, "yes"),
        (2, None),
        (3, ""),
        (1, "ok"),
    ]
    docs = make_documents_df(spark, [*rows, (4, item[:22]), (5, item[22:])])
    benchmark = make_benchmark_df(
        spark, [(7, item), (7, item), (8, "yes"), (9, None), (10, "?!")]
    )
    result = find_contamination(docs, benchmark)
    assert result.count() == docs.count()
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(matches)"),
        [(1, 7, 1, 1, 10), (1, 7, 1, 1, 10), (None, 7, 0, 200_001, 200_010)],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df, [(None,), (1,), (2,), (3,), (4,), (5,)], "doc_id")


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_drop_contaminated_joins_only_with_multiple_blocks(spark, block_bytes):
    items = [(n, generate_text(n, 20)) for n in range(6)]
    rows = [
        (
            n,
            f"{generate_text(100 + n, 30)} {apply_random_edits(generate_text(n, 20), 2, n)}",
        )
        for n in range(10)
    ]
    config = MatchConfig(block_bytes=block_bytes)
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    )
    assert_rows_equal(clean_df, [(n,) for n in range(6, 10)], "doc_id")
    plan = clean_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("Join" in plan) == (block_bytes == 300)


def test_single_block_scans_once_without_shuffle(spark, corpus):
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    plan = (
        find_contamination(docs, benchmark)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan


def test_empty_tables_flag_nothing(spark):
    rows = [(1, generate_text(1, 20))]
    unflagged = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_rows(unflagged) == [(1, False, [])]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_rejects_error_percent_of_100():
    with pytest.raises(ValueError, match="no edit touches"):
        MatchConfig(error_percent=100)
