"""Detect heavy-hitter owners in the order stream using a fixed-size sketch.

The sketch is a set of Misra-Gries counters, merged with each batch as in Agarwal et al.,
"Mergeable Summaries" (2012). With ``k`` counters and ``N`` messages, it never overestimates a count
and underestimates it by at most ``N / (k + 1)``, regardless of message order or batching.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, nth_value, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from orderlake.operators.merge import merge_into
from orderlake.operators.messages import parse_orders
from orderlake.schemas import build_schema
from orderlake.sources.lake import Lake
from orderlake.sources.table import Batch, TableSpec
from orderlake.streaming.runner import start

NUM_COUNTERS = 400
# The row with a null owner holds the exact total message count.
OWNER_COUNTERS = TableSpec(
    "owner_counters", build_schema(order_owner=StringType(), messages=LongType())
)


def start_owner_counters(
    records: DataFrame,
    lake: Lake,
    num_counters: int = NUM_COUNTERS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge the per-owner counts of each batch of order records into ``OWNER_COUNTERS``."""
    target = lake.table(OWNER_COUNTERS)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        counts_df = batch_df.rollup("order_owner").agg(count("*").alias("messages"))
        merge_into(
            target,
            counts_df,
            lambda old, new: _prune_counters(old.union(new), num_counters),
            batch=batch,
        )

    owners_df = parse_orders(records).select("order_owner").dropna()
    return start(owners_df, lake.checkpoint("owner_counters"), merge_batch, every)


def read_heavy_owners(lake: Lake, min_share: float = 0.0125) -> DataFrame:
    """Return the owners whose estimated count is at least ``min_share`` of all messages."""
    counters_df = lake.table(OWNER_COUNTERS).read()
    total_messages = counters_df.agg(F.max("messages")).first()[0] or 0
    return counters_df.where(
        col("order_owner").isNotNull() & (col("messages") >= min_share * total_messages)
    ).select(
        "order_owner",
        col("messages").alias("approx_messages"),
        lit(total_messages).cast("bigint").alias("total_messages"),
    )


def _prune_counters(counts_df: DataFrame, num_counters: int) -> DataFrame:
    """Keep the total and the top counters, decrementing each counter by the largest evicted count."""
    is_total = col("order_owner").isNull()
    sort_order = [is_total.desc(), desc("messages"), col("order_owner")]
    first_evicted_rank = num_counters + 2
    top_counts_df = (
        counts_df.groupBy("order_owner")
        .agg(F.sum("messages").alias("messages"))
        .orderBy(*sort_order)
        .limit(first_evicted_rank)
    )
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("messages", first_evicted_rank).over(global_window), lit(0)
    )
    adjusted_count = col("messages") - when(is_total, 0).otherwise(decrement)
    return top_counts_df.withColumn("messages", adjusted_count).where(
        col("messages") > 0
    )
