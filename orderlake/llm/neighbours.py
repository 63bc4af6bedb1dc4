"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Vectors are hash-partitioned by id into bounded shards, and one task builds a
:class:`~orderlake.llm.graph.Graph` per shard. Queries are sent to every shard in bounded blocks.
Beam search candidates are rescored in double precision, and the top results across shards are kept.

Inputs have an integer ``vec_id`` and an ``embedding``. A row is ignored if its id is null, or its
vector is null, zero, or has a null or non-finite component. Vectors of different dimensions are
never compared. Rows are deduplicated by id, keeping the vector that sorts first, and a query never
returns its own id. Identical vectors share one node so that duplicates cannot saturate the beam.
Empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from orderlake.llm.graph import NO_NODE, Graph, rescale_vectors
from orderlake.llm.words import lengths_to_offsets, concat_ranges
from orderlake.sources.scratch import materialize

_NODE_SCHEMA = (
    "dimensions int, shard long, node long, vec_ids array<long>, vector array<double>, "
    "edges array<int>, is_entry boolean"
)
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Number of queries whose candidates are held in memory at once.
_QUERY_BATCH_SIZE = 256

# Takes a shard's graph and a batch of queries, and returns the candidate nodes for each query.
CandidateGenerator = Callable[[Graph, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index with one row per node, which can be saved and loaded like any other table."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        shard_rows: int = 8192,
        degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
    ) -> Self:
        """Index all valid rows. Larger shards reduce total search cost but need wider beams."""
        vectors = _filter_valid_embeddings(embeddings).withColumn(
            "shard", _hash_partition_id(embeddings.count() / shard_rows)
        )
        nodes = vectors.groupBy("dimensions", "shard").applyInArrow(
            lambda shard: _build_shard_graph(shard, degree, beam, alpha), _NODE_SCHEMA
        )
        return cls(materialize(nodes, "index"))

    def search(
        self, queries: DataFrame, k: int, *, beam: int = 96, block_rows: int = 16_384
    ) -> DataFrame:
        """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties go to the smaller id. Each task searches one shard for about ``block_rows`` queries.
        """
        beam_width = max(beam, 2 * k + 1)
        return self._best(
            queries, k, block_rows, lambda graph, batch: graph.search(batch, beam_width)
        )

    def search_exactly(
        self, queries: DataFrame, k: int, *, block_rows: int = 16_384
    ) -> DataFrame:
        """Run a brute-force :meth:`search` to get the ground truth for :func:`compute_recall`."""

        def get_all_nodes(graph: Graph, batch: np.ndarray) -> np.ndarray:
            return np.broadcast_to(
                np.arange(len(graph.points)), (len(batch), len(graph.points))
            )

        return self._best(queries, k, block_rows, get_all_nodes)

    def _best(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        generate_candidates: CandidateGenerator,
    ) -> DataFrame:
        max_shard_id = self.nodes.agg(F.max("shard")).first()[0] or 0
        num_blocks = max(1, ceil(queries.count() / block_rows))
        queries = _filter_valid_embeddings(queries).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        group_keys = ("dimensions", "shard", "block")
        grouped_nodes = self.nodes.withColumn(
            "block", _explode_range(num_blocks - 1)
        ).groupBy(*group_keys)
        grouped_queries = queries.withColumn(
            "shard", _explode_range(max_shard_id)
        ).groupBy(*group_keys)
        shard_results = grouped_nodes.cogroup(grouped_queries).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, generate_candidates),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = shard_results.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours retrieved, or 1 if there are none."""
    missed = ground_truth.join(retrieved, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(1, ground_truth.count())


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``dimensions`` for valid rows, deduplicated by id."""
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = ~exists(vector, lambda component: component.isNull())
    valid_embeddings = embeddings.where(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    deduplicated = valid_embeddings.groupBy(col("vec_id").cast("long")).agg(
        F.min(vector).alias("vector")
    )
    return deduplicated.withColumn("dimensions", size("vector"))


def _hash_partition_id(num_partitions: float) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(1, ceil(num_partitions))))


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max_value).cast("long")))


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _build_shard_graph(
    shard: pa.Table, degree: int, beam: int, alpha: float
) -> pa.Table:
    """Build one shard's node table, sorted by vector so it is independent of input row order."""
    vectors, row_to_node = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    graph = Graph.build(rescale_vectors(vectors), degree, beam, alpha)
    nodes = np.arange(len(vectors))
    vec_ids = shard["vec_id"].to_numpy()
    return pa.table(
        {
            "dimensions": shard["dimensions"][: len(nodes)],
            "shard": shard["shard"][: len(nodes)],
            "node": nodes,
            "vec_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_to_node)),
                vec_ids[np.lexsort((vec_ids, row_to_node))],
            ),
            "vector": list(vectors),
            "edges": list(graph.edges),
            "is_entry": np.isin(nodes, graph.entries),
        }
    )


def _search_shard(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    generate_candidates: CandidateGenerator,
) -> pa.Table:
    """Return the top ``k`` matches in one shard for each query in the block."""
    if not len(nodes) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    queries = _to_matrix(query_block["vector"])
    graph = Graph(
        rescale_vectors(vectors),
        _to_matrix(nodes["edges"]),
        np.flatnonzero(nodes["is_entry"]),
    )
    vec_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    ids_per_node = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    offsets = lengths_to_offsets(ids_per_node)
    query_ids = query_block["vec_id"].to_numpy()
    results = []

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_candidates = generate_candidates(graph, rescale_vectors(queries[batch]))
        for query_id, query, candidates in zip(
            query_ids[batch], queries[batch], batch_candidates, strict=True
        ):
            candidates = candidates[candidates != NO_NODE]
            # Sum left to right so identical vectors get exactly the same score in every shard.
            scores = (vectors[candidates] * query).cumsum(axis=1)[:, -1]
            # Each node's ids are sorted. Take up to k + 1, since one may be the query's own id.
            id_counts = np.minimum(ids_per_node[candidates], k + 1)
            candidate_ids = vec_ids[concat_ranges(offsets[candidates], id_counts)]
            scores = np.repeat(scores, id_counts)
            order = np.lexsort((candidate_ids, -scores))
            top_k = order[candidate_ids[order] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )
