"""Near-duplicate document detection with HyperMinHash LSH and exact Jaccard verification.

Each document is represented by its set of distinct five-word shingles, ASCII-lowercased and hashed
to 64 bits. A shorter text yields a single shingle. Two documents share an edge if their Jaccard
similarity meets the threshold, and each connected component is a near-duplicate group.

1. Identical shingle sets are deduplicated, so exact copies cost only one row each.
2. Sets whose sketches match in an LSH band share a bucket and become candidates.
3. Candidates are clustered around a common neighbour (the ``gathering`` column) and split into
   blocks of bounded size. One task verifies each block and returns a spanning forest instead of
   pairs. Blocks of a large cluster overlap slightly, so that large numbers of near duplicates are
   connected in linear time.
4. Buckets that still span multiple groups and blocks are resolved exactly. Sets with too many
   unique shingles cannot match and are pruned, which empties buckets caused by shared boilerplate.
   The rest are compared by block pair, skipping pairs already known to be in the same group.

No bucket is capped or skipped. False negatives come only from the sketches, at a rate of about
1 in 100,000 for pairs exactly at the threshold and a much lower rate above it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.llm import hyperminhash
from orderlake.llm.corpus import broadcast_if_small, apply_text_udf, small_arrow_batches
from orderlake.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
    split_words,
)
from orderlake.operators.components import find_connected_components
from orderlake.operators.skew import lookup_join
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

_SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>"
_FULL_SET_SCHEMA = f"{_SKETCH_SCHEMA}, registers array<short>, shingles array<long>"
# A set's weight is its shingle count plus this overhead for its sketch and comparison row.
_SET_WEIGHT = 512
# Minimum and maximum target block weight. The maximum equals 16 MB of shingles.
_BLOCK_WEIGHTS = (1 << 16, 1 << 21)
# Approximate number of sets per block replicated to another block in the cluster, chosen by hash.
_GUESTS = 16
# Number of edges that one task merges in memory.
_TASK_LINKS = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Group documents whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Returns one row per input row with its integer ``doc_id``, shingle count (``n_shingles``), the
    minimum id in its group (``component_id``), and whether it represents the group (``kept``).

    A text that is null or has no words forms a singleton group. A row with a null id is not
    matched: it has no group and is kept. Duplicate rows get the same result, and distinct sets with
    the same minimum id share a group. Empty input returns an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with small_arrow_batches(docs.sparkSession):
        return _compute_groups(
            docs.select(col("doc_id").cast("long"), "text"), percent, width
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken by the smallest text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, percent, width)
    duplicate_ids = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(
        duplicate_ids.where(~col("kept") | (col("rows") > 1)), "fates"
    )

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    # Size repeated ids separately for broadcast: they are rare even when near duplicates are common.
    repeated = join_docs(duplicate_ids.where("kept"), "left_semi").groupBy("doc_id")
    deduplicated = repeated.agg(
        min_by(struct("*"), struct("text")).alias("row")
    ).select("row.*")
    return join_docs(duplicate_ids, "left_anti").union(deduplicated)


def _compute_groups(docs: DataFrame, percent: int, width: int) -> DataFrame:
    sketch_fn = partial(
        _sketch_texts, width=width, band=hyperminhash.choose_band_width(percent / 100)
    )
    sketch = apply_text_udf(
        partial(sketch_fn, in_full=False), _SKETCH_SCHEMA, "text"
    ).alias("sketch")
    sketches = materialize(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
    )

    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), first("bands").alias("bands")
    )
    anchors = broadcast_if_small(materialize(_find_anchors(distinct_sets), "anchors"))
    texts = docs.withColumnRenamed("doc_id", "node").join(anchors, "node").distinct()
    full_set = apply_text_udf(
        partial(sketch_fn, in_full=True), _FULL_SET_SCHEMA, "text"
    ).alias("set")
    sets = texts.select("node", "anchor", full_set).select("node", "anchor", "set.*")

    groups = distinct_sets.select("digest", col("node").alias("label"))
    for forest in _build_forests(materialize(sets, "sets"), percent):
        groups = _relabel(groups, forest)
    doc_id = col("doc_id")
    component = when(doc_id.isNotNull(), coalesce("label", doc_id))
    return lookup_join(sketches, groups, ["digest"], "left").select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        doc_id.eqNullSafe(component).alias("kept"),
    )


def _find_anchors(distinct_sets: DataFrame) -> DataFrame:
    """Return each set that shares a bucket and its anchor, the minimum hashed id in its buckets."""
    members = distinct_sets.select("node", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("members"), F.min(xxhash64("node")).alias("anchor")
    )
    candidates = lookup_join(members, buckets.where(col("members") > 1), ["bucket"])
    return candidates.groupBy("node").agg(F.min("anchor").alias("anchor"))


def _build_forests(sets: DataFrame, percent: int) -> list[DataFrame]:
    """Build forests that, applied in order, map each node to the minimum id in its group."""
    sets = sets.withColumns(
        {"label": col("node"), "weight": col("n_shingles") + _SET_WEIGHT}
    )
    weight_per_partition = (
        sets.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(sets.sparkSession)
    block_weight = int(np.clip(weight_per_partition, *_BLOCK_WEIGHTS))

    assigned = _assign_blocks(sets.withColumn("gathering", col("anchor")), block_weight)
    is_replicated = pmod(F.hash("digest"), lit(block_weight)) < _GUESTS * col("weight")
    replica_block = xxhash64(
        "gathering", pmod(xxhash64(lit("away"), "digest"), "parts")
    )
    tiles = array_distinct(
        array("block", when(is_replicated, replica_block).otherwise(col("block")))
    )
    tiles = assigned.withColumn("tile", explode(tiles)).withColumn("block", col("tile"))
    initial_forest = _verified_forest(tiles, percent)

    unresolved = materialize(
        _find_unresolved_sets(_relabel(assigned, initial_forest)), "unsettled"
    )
    if unresolved.isEmpty():
        return [initial_forest]
    candidates = _filter_by_shingle_overlap(unresolved, sets, percent)
    comparisons = sets.drop("label").join(
        _plan_block_comparisons(candidates, block_weight), "digest"
    )
    other_block = xxhash64("other", "other_part")
    comparisons = comparisons.withColumn(
        "other_part", explode(sequence(lit(0), col("other_parts") - 1))
    ).withColumn(
        "tile", xxhash64(least("block", other_block), greatest("block", other_block))
    )
    return [initial_forest, _verified_forest(comparisons, percent)]


def _assign_blocks(sets: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each cluster into ``parts``, assigning each set a ``part`` and ``block``."""
    part_counts = sets.groupBy("gathering").agg(
        F.ceil(F.sum("weight") / block_weight).alias("parts")
    )
    large_clusters = materialize(part_counts.where(col("parts") > 1), "gatherings")
    return (
        sets.join(broadcast_if_small(large_clusters), "gathering", "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("digest"), "parts"))
        .withColumn("block", xxhash64("gathering", "part"))
    )


def _find_unresolved_sets(sets: DataFrame) -> DataFrame:
    """Return the sets in buckets spanning multiple blocks and groups, with those ``buckets``."""
    members = sets.withColumn("bucket", explode("bands"))
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("block") < F.max("block")
    )
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    members = lookup_join(members, buckets, ["bucket"])
    return members.groupBy("digest", "label", "anchor", "n_shingles", "weight").agg(
        collect_set("bucket").alias("buckets")
    )


def _filter_by_shingle_overlap(
    unresolved: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep sets that share at least ``percent`` of their shingles with other unresolved sets."""
    set_id = xxhash64("digest").alias("owner")
    full_sets = sets.join(
        broadcast_if_small(unresolved.select("digest")), "digest", "left_semi"
    )
    occurrences = full_sets.select(
        set_id, explode("shingles").alias("shingle")
    ).groupBy("shingle")
    occurrences = occurrences.agg(
        count("*").alias("sets"), F.min("owner").alias("owner")
    )
    unique_counts = occurrences.where(col("sets") == 1).groupBy("owner").count()
    shared_count = col("n_shingles") - coalesce("count", lit(0))
    with_counts = unresolved.select("*", set_id).join(unique_counts, "owner", "left")
    return with_counts.where(100 * shared_count >= percent * col("n_shingles")).select(
        unresolved.columns
    )


def _plan_block_comparisons(unresolved: DataFrame, block_weight: int) -> DataFrame:
    """Return each set's ``block`` and every cluster (``other``) that shares a bucket with it.

    A large group becomes its own cluster (a ``core``), which needs no internal comparisons.
    """
    cores = unresolved.groupBy("anchor", "label").agg(F.sum("weight").alias("total"))
    cores = cores.where(2 * col("total") >= block_weight).withColumn(
        "core", col("label")
    )
    sets = lookup_join(unresolved, cores, ["anchor", "label"], "left")
    sets = materialize(
        sets.withColumn("gathering", xxhash64("anchor", "core")), "unsettled"
    )
    members = _assign_blocks(sets, block_weight).withColumn(
        "bucket", explode("buckets")
    )
    other_clusters = members.select(
        "bucket",
        col("gathering").alias("other"),
        col("parts").alias("other_parts"),
        col("core").alias("other_core"),
    )
    pairs = lookup_join(members, other_clusters.distinct(), ["bucket"])
    pairs = pairs.where(coalesce(col("core") != col("other_core"), lit(True)))
    return pairs.select("digest", "label", "block", "other", "other_parts").distinct()


def _relabel(rows: DataFrame, forest: DataFrame) -> DataFrame:
    """Replace each ``label`` with its root in ``forest``."""
    with_roots = rows.join(forest.withColumnRenamed("node", "label"), "label", "left")
    return with_roots.withColumn("label", coalesce("root", "label")).drop("root")


def _verified_forest(candidates: DataFrame, percent: int) -> DataFrame:
    """Verify the candidates in each ``tile`` and merge all resulting edges into one forest."""
    tiles = candidates.select(
        "tile", "block", "label", "bands", "registers", "shingles"
    )
    edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _verify(tile, percent), "node long, root long"
    )
    edges = materialize(edges, "links")
    # Compute components locally in each task first, which avoids most global iterations.
    num_tasks = max(1, ceil(edges.count() / _TASK_LINKS))
    star_edges = edges.coalesce(num_tasks).mapInArrow(_link_to_roots, edges.schema)
    return (
        find_connected_components(star_edges)
        if num_tasks > 1
        else broadcast(materialize(star_edges, "stars"))
    )


def _link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the minimum node of its connected component in these batches."""
    edges = [
        np.zeros((2, 0), np.int64),
        *(np.stack(batch.columns) for batch in batches),
    ]
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    roots = nodes[parents]
    yield pa.record_batch({"node": nodes, "root": roots}).filter(roots < nodes)


def _verify(tile: pa.Table, percent: int) -> pa.Table:
    """Verify pairs within one block or across two, mapping labels to their component's minimum."""
    tile = tile.sort_by("block")
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy()
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    registers = (
        pc.list_flatten(tile["registers"])
        .to_numpy()
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    vocabulary, shingles = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )

    roots = labels.copy()
    in_current_set = np.zeros(len(vocabulary), bool)
    min_estimate = hyperminhash.min_jaccard_estimate(percent / 100)
    second_block_start = blocks.searchsorted(blocks[-1])
    for row in range(second_block_start or len(tile) - 1):
        candidates = np.arange(second_block_start or row + 1, len(tile))
        candidates = candidates[roots[candidates] != roots[row]]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= min_estimate]

        current_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_current_set[current_shingles] = True
        is_shared = in_current_set[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            roots_to_merge = roots[np.append(matches, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    nodes, rows = np.unique(labels, return_index=True)
    return pa.table({"node": nodes, "root": roots[rows]}).filter(roots[rows] < nodes)


def _sketch_texts(texts: pa.Array, width: int, band: int, in_full: bool) -> pa.Array:
    """Sketch each text's shingle set, using ``band`` registers per LSH band.

    The result follows ``_FULL_SET_SCHEMA`` if ``in_full`` is true, otherwise ``_SKETCH_SCHEMA``.
    """
    sets = _build_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    registers = hyperminhash.build_sketches(sets)
    columns = {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "bands": pa.array(
            list(hyperminhash.compute_band_keys(registers, band)), pa.list_(pa.int64())
        ),
    }
    if in_full:
        columns["registers"] = pa.array(
            list(registers.view(np.int16)), pa.list_(pa.int16())
        )
        columns["shingles"] = pa.array(
            [s.view(np.int64) for s in sets], pa.list_(pa.int64())
        )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    ngrams_by_length = list(ngram_hashes(words.hashes()[words.codes], width))
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        length = max(1, min(width, stop - start))
        shingles = np.sort(ngrams_by_length[length - 1][start : stop - length + 1])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets
