"""Detect benchmark contamination in documents using approximate matching.

A document matches an item if one of its passages is within k word insertions, deletions or
substitutions of the item. If the item is split into k + 1 segments, at least one segment must match
exactly. Each task therefore looks up the document's word n-grams in an index of segments and
computes the edit distance only around those hits, using the bit-parallel algorithm of Myers (1999).
This finds every match within the edit threshold without shuffling the documents.

Words are runs of letters and digits, case-folded and Unicode-normalized. Null or empty texts never
match. Rows are evaluated independently, even if their IDs are null or duplicated. Benchmark items
are deduplicated. An empty benchmark flags nothing, and empty input produces empty output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from orderlake.llm.corpus import (
    broadcast_if_small,
    document_key,
    apply_text_udf,
    sanitize_text,
)
from orderlake.llm.words import split_normalized_words, concat_ranges, ngram_hashes
from orderlake.sources.scratch import materialize

_MATCH_FIELDS = ("item_id", "edits", "first_word", "last_word")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)
# Hash prefix bits for the lookup table that rejects most n-grams before the binary search.
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and the size limit for benchmark data sent to each task.

    The maximum edit distance is ``error_percent`` of an item's word count, rounded down. Items
    shorter than ``min_words`` are ignored because they can match by chance. A benchmark larger than
    ``block_bytes`` is split into blocks of about that size, with one document scan per block.
    """

    error_percent: int = 20
    min_words: int = 6
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError("an item needs at least one word that no edit touches")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each row of ``docs``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. ``matches`` has one entry per
    matched item, sorted by ``item_id``, with the ``edits`` and the 1-based ``first_word`` and
    ``last_word`` of the closest passage. Ties are broken by earliest end, then shortest length.

    A single-block benchmark requires one pass over the documents and no shuffle.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, config)
    empty_matches = array().cast(_MATCHES_SCHEMA)
    matches = coalesce(_search(first_block, config), empty_matches).alias("matches")
    result_df = docs.select(document_key("text").alias("key"), matches)
    if other_blocks:
        extra_df = _find_matches(docs, other_blocks, config).select(
            "key", explode("matches").alias("match")
        )
        extra_df = extra_df.groupBy("key").agg(collect_set("match").alias("more"))
        result_df = result_df.join(materialize(extra_df, "matches"), "key", "left")
        result_df = result_df.withColumn(
            "matches", concat("matches", coalesce("more", empty_matches))
        )
    return result_df.select(
        "key.doc_id",
        (size("matches") > 0).alias("contaminated"),
        sort_array(array_distinct("matches")).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that match any item in ``benchmark``.

    The first benchmark block is applied as a filter, so only additional blocks can cause a shuffle.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, config)
    if other_blocks:
        contaminated_df = broadcast_if_small(
            _find_matches(docs, other_blocks, config).select("key")
        )
        docs = docs.join(
            contaminated_df, document_key("text") == contaminated_df["key"], "left_anti"
        )
    return docs.where(_search(first_block, config).isNull())


def find_best_match_end(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end position of the first passage closest to ``pattern``.

    Bit i of the vertical deltas ``v_pos`` and ``v_neg`` indicates whether the distance increases or
    decreases from pattern prefix length i to i + 1, for passages ending at the current word.
    """
    word_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg, edits = full_mask, 0, len(pattern)
    best = edits, 0
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        edits += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if edits < best[0]:
            best = edits, end
    return best


def _split_benchmark(benchmark: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Split the deduplicated items into one or more blocks small enough to send to every task."""
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items_df = items_df.distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = ceil(total_bytes / config.block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items_df.where(block_id == index) for index in range(num_blocks)]


def _search(block: DataFrame, config: MatchConfig) -> Column:
    """Return the matches between ``text`` and one benchmark block, or null if there are none."""
    return apply_text_udf(
        _BenchmarkIndex.of(block.toArrow(), config).search, _MATCHES_SCHEMA, "text"
    )


def _find_matches(
    docs: DataFrame, blocks: Sequence[DataFrame], config: MatchConfig
) -> DataFrame:
    """Return the ``key`` and ``matches`` of contaminated rows, unioned across ``blocks``."""
    match_dfs = []
    for block in blocks:
        # Using explode runs the search only once. A filter would be pushed down and run it again.
        matches = explode(array_compact(array(_search(block, config)))).alias("matches")
        match_dfs.append(
            materialize(
                docs.select(document_key("text").alias("key"), matches), "matches"
            )
        )
    return reduce(DataFrame.union, match_dfs)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Index of benchmark items stored as word hashes, with their segments sorted by hash."""

    item_ids: list[int | None]
    item_words: np.ndarray
    item_offsets: np.ndarray
    budgets: np.ndarray
    lengths: frozenset[int]
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, config: MatchConfig) -> Self:
        tokens = split_normalized_words(benchmark["text"].combine_chunks(), digits=True)
        item_words = tokens.hashes()[tokens.codes]
        word_counts = np.diff(tokens.offsets)
        max_edits = word_counts * config.error_percent // 100
        num_segments = np.where(word_counts >= config.min_words, max_edits + 1, 0)
        items = np.repeat(np.arange(len(word_counts)), num_segments)
        segments = concat_ranges(0 * num_segments, num_segments)
        starts = segments * word_counts[items] // num_segments[items]
        lengths = (segments + 1) * word_counts[items] // num_segments[items] - starts

        hashes = np.zeros(len(items), np.uint64)
        for length, ngrams in enumerate(
            ngram_hashes(item_words, lengths.max(initial=0)), 1
        ):
            length_mask = lengths == length
            hashes[length_mask] = ngrams[
                tokens.offsets[items[length_mask]] + starts[length_mask]
            ]
        order = np.argsort(hashes)
        return cls(
            benchmark["item_id"].to_pylist(),
            item_words,
            tokens.offsets,
            max_edits,
            frozenset(lengths.tolist()),
            hashes[order],
            items[order],
            starts[order],
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text, or null if it has none."""
        tokens = split_normalized_words(texts, digits=True)
        words = tokens.hashes()[tokens.codes]
        positions, first_segments, counts = self._hits(words)
        hit_offsets = np.searchsorted(positions, tokens.offsets)
        results: list[list[tuple] | None] = [None] * len(texts)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            hit_slice, (start, stop) = (
                slice(*hit_offsets[row : row + 2]),
                tokens.offsets[row : row + 2],
            )
            segments = concat_ranges(first_segments[hit_slice], counts[hit_slice])
            anchors = (
                np.repeat(positions[hit_slice] - start, counts[hit_slice])
                - self.starts[segments]
            )
            matches = self._verify(words[start:stop], self.items[segments], anchors)
            results[row] = list(matches) or None
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return each hit's position, first segment index and segment count, sorted by position."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _PREFILTER_BITS)] = True
        hits = [np.zeros((3, 0), np.int64)]
        for length, ngrams in enumerate(
            ngram_hashes(words, max(self.lengths, default=0)), 1
        ):
            if length in self.lengths:
                positions = np.flatnonzero(
                    prefilter[(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
                )
                first_segments = np.searchsorted(self.hashes, ngrams[positions])
                counts = (
                    np.searchsorted(self.hashes, ngrams[positions], "right")
                    - first_segments
                )
                hits.append(
                    np.stack([positions, first_segments, counts])[:, counts > 0]
                )
        all_hits = np.concatenate(hits, axis=1)
        return all_hits[:, np.argsort(all_hits[0])]

    def _verify(
        self, words: np.ndarray, items: np.ndarray, anchors: np.ndarray
    ) -> Iterator[tuple]:
        """Verify candidate items by edit distance near ``anchors``, their starts if unedited."""
        order = np.lexsort((anchors, items))
        unique_items, group_starts = np.unique(items[order], return_index=True)
        for item, item_anchors in zip(
            unique_items, np.split(anchors[order], group_starts[1:]), strict=True
        ):
            pattern = self.item_words[
                slice(*self.item_offsets[item : item + 2])
            ].tolist()
            max_edits = int(self.budgets[item])
            max_length = len(pattern) + max_edits
            candidates = []
            for cluster in np.split(
                item_anchors,
                np.flatnonzero(np.diff(item_anchors) > max_length + max_edits) + 1,
            ):
                start = max(0, int(cluster[0]) - max_edits)
                edits, end = find_best_match_end(
                    pattern, words[start : cluster[-1] + max_length].tolist()
                )
                candidates.append((edits, start + end))
            edits, end = min(candidates)
            if edits <= max_edits:
                reversed_words = words[max(0, end - max_length) : end][::-1].tolist()
                _, length = find_best_match_end(pattern[::-1], reversed_words)
                yield self.item_ids[item], edits, end - length + 1, end
