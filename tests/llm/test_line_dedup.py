import random

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from tests.llm.support import make_documents_df
from tests.support import assert_rows_equal, collect_rows


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines in doc_id order, returning (doc_id, text, removed line count) rows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(nonblank, nonblank[1:], nonblank[2:], strict=False):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduped_text, len(removed_indices)))
    return results


def test_sample_corpus_matches_sequential_reference(spark, corpus):
    expected = reference_line_dedup(
        collect_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    )
    assert any(removed for *_, removed in expected)
    assert_rows_equal(
        plans.line_dedup(spark, corpus), expected, "doc_id", "text", "removed_lines"
    )


def test_random_lines_match_sequential_reference(spark, as_if_large):
    rng = random.Random(2)
    lines = [*"abcdefghijklmn", " a\r", "", " \t"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 30)))) for n in range(200)
    ]
    result = find_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result, reference_line_dedup(rows), "doc_id", "text", "removed_lines"
    )


def test_overlapping_and_adjacent_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "a\nb\n\nc\nd\nx\ny\nz\nown\nb\nc\nd"),
    ]
    spans = [{"first": 1, "last": 8}, {"first": 10, "last": 12}]
    result = find_repeated_lines(make_documents_df(spark, rows)).where("doc_id = 3")
    assert collect_rows(result) == [(3, "own", 12, 11, spans)]


def test_handles_edge_case_rows(spark):
    duplicate_text = "a\nb\nc"
    rows = [
        (None, f"{duplicate_text}\nown"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
    ]
    rows += [(7, None), (8, ""), (9, "a\nb")]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df, [(None, "own"), *rows[1:3], *rows[4:]], "doc_id", "text"
    )
    assert_rows_equal(deduped_df.select("lines", "key").distinct(), [("x", "x")])
    assert find_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_deduplicates_very_long_document(spark):
    blocks = [f"{n}a\n{n}b\n{n}c" for n in range(30_000)]
    rows = [
        (1, "\n".join(blocks)),
        (2, "".join(f"{b}\nown {n}\n" for n, b in enumerate(blocks))),
    ]
    result = find_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result, reference_line_dedup(rows), "doc_id", "text", "removed_lines"
    )
