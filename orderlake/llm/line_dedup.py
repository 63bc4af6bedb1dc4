"""Deduplicate spans of lines across a corpus, as the C4 dataset did with sentences.

Each document is split into sliding windows of consecutive lines (three by default). When a window
occurs more than once, the first occurrence is kept and the lines of all later ones are removed.
Occurrences are ordered by ``doc_id``, then by line number.

To find duplicates, 128-bit window hashes are shuffled instead of the text. Counts are aggregated
map-side first, and the join lets Spark split skewed keys (windows shared by many documents).

Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines do not
count towards a window and are removed only inside a duplicate one. Null text stays null, and text
shorter than one window is unchanged. Rows with a null id sort last. Rows with the same id and text
are treated as one document and get the same result; rows that share only an id are ordered by a
hash. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from orderlake.llm.corpus import document_key
from orderlake.operators.skew import lookup_join

_WHITESPACE = " \t\n\x0b\x0c\r"


def find_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Report the deduplicated text and the removed lines for each row.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, the ``removed_lines`` count,
    and ``removed_spans``: the 1-based ``first`` and ``last`` line numbers of each removed span.
    """
    return _remove_duplicate_spans(docs, window).select(
        "key.doc_id", "text", "n_lines", "removed_lines", "removed_spans"
    )


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line spans from ``docs`` and drop rows that become blank as a result."""
    has_content = btrim("text", lit(_WHITESPACE)) != ""
    deduped = _remove_duplicate_spans(docs, window).where(
        (size("removed_spans") == 0) | has_content
    )
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each original ``row`` as a struct, with its deduplicated text and removal statistics."""
    keyed_docs = docs.select(
        document_key("text").alias("key"), struct("*").alias("row")
    )
    empty_spans = array().cast("array<struct<first: int, last: int>>")
    keyed_docs = keyed_docs.join(
        _find_duplicate_spans(_hash_line_windows(docs, window)), "key", "left"
    ).select(
        "key",
        "row",
        coalesce("spans", empty_spans).alias("removed_spans"),
        split("row.text", "\n").alias("lines"),
    )
    spans = col("removed_spans")
    lines = col("lines")
    retained_segments = zip_with(
        array_prepend(spans["last"], 0),
        array_append(spans["first"], array_size(lines) + 1),
        lambda prev_end, next_start: F.slice(
            lines, prev_end + 1, next_start - prev_end - 1
        ),
    )
    removed_count = aggregate(
        spans, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return keyed_docs.withColumns(
        {
            "text": array_join(flatten(retained_segments), "\n"),
            "n_lines": coalesce(array_size(lines), lit(0)),
            "removed_lines": removed_count,
        }
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's hash (``high``, ``low``) and its document key and span (``place``)."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(
            btrim(line, lit(_WHITESPACE)).alias("line"), (i + 1).alias("no")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda entry: entry["line"] != "")
    docs = docs.select(
        document_key("text").alias("key"), non_blank_lines.alias("lines")
    )
    lines = col("lines")

    def hash_window(start_line: Column, i: Column) -> Column:
        texts = [lines[i + offset]["line"] for offset in range(window)]
        span = struct(
            start_line["no"].alias("first"), lines[i + window - 1]["no"].alias("last")
        )
        return struct(
            xxhash64(*texts).alias("high"),
            xxhash64(lit("low"), *texts).alias("low"),
            struct("key", span.alias("span")).alias("place"),
        )

    start_lines = F.slice(lines, 1, greatest(array_size(lines) - window + 1, lit(0)))
    return docs.select(inline(transform(start_lines, hash_window)))


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """Return the merged ``spans`` of duplicate windows per document, excluding first occurrences."""
    hash_counts = windows.groupBy("high", "low").agg(
        F.min("place").alias("earliest"), count("*").alias("occurrences")
    )
    duplicates = lookup_join(
        windows, hash_counts.where(col("occurrences") > 1), ["high", "low"]
    )
    duplicates = duplicates.where(col("place") != col("earliest"))
    doc_spans = duplicates.groupBy("place.key").agg(
        sort_array(collect_set("place.span")).alias("all")
    )

    # Windows sorted by start are also sorted by end, so merging only needs to compare neighbours.
    spans = col("all")

    def has_gap(prev_span: Column, next_span: Column) -> Column:
        return coalesce(next_span["first"] > prev_span["last"] + 1, lit(True))

    merged_spans = zip_with(
        F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1))),
        lambda first_span, last_span: first_span.withField("last", last_span["last"]),
    )
    return doc_spans.select("key", merged_spans.alias("spans"))
