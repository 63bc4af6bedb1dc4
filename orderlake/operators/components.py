"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The iteration count grows logarithmically with component size, and the edge count never increases.
Neighbourhoods are only aggregated and joined, so no task holds all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from orderlake.operators.skew import lookup_join
from orderlake.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node in its connected component.

    ``edges`` and the result have the columns ``node`` and ``root``, where ``root < node``.
    The smallest node in a component has no row of its own.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
