"""Streaming totals per tier, based on the latest revision of each order.

When a revision supersedes another, the old one is retracted from its tier's total and the new
one is added. Counted revisions are appended to ``CURRENT_REVISIONS``, so a batch writes only its
changes. Periodic compaction removes superseded revisions and range-partitions the rest by order
ID. A batch reads only the ranges near its own IDs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from orderlake.functions.keys import latest_first_sort_key
from orderlake.operators.latest import get_latest_per_order
from orderlake.operators.merge import (
    ORDER_ID_KEY,
    build_id_range_filter,
    cached,
    merge_into,
)
from orderlake.schemas import build_schema
from orderlake.sources.lake import Lake
from orderlake.sources.table import Batch, TableSpec
from orderlake.streaming.runner import start

BATCHES_BEFORE_PRUNING = 60
CURRENT_REVISIONS = TableSpec(
    "tier_totals/revisions",
    build_schema(
        order_id=LongType(),
        event_ts=TimestampType(),
        membership=StringType(),
        order_value=IntegerType(),
    ),
)
TIER_TOTALS = TableSpec(
    "tier_totals/totals",
    build_schema(
        membership=StringType(),
        order_count=LongType(),
        valued_orders=LongType(),
        value_sum=LongType(),
    ),
)


def start_tier_totals(
    curated: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamingQuery:
    """Update ``TIER_TOTALS`` after each batch of a curated stream."""
    revisions_table = lake.table(CURRENT_REVISIONS)
    totals_table = lake.table(TIER_TOTALS)

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        with (
            cached(get_latest_per_order(batch_df)) as incoming_df,
            cached(
                _find_superseding_revisions(revisions_table.read(), incoming_df)
            ) as changes_df,
        ):
            deltas_df = _build_signed_deltas(changes_df, "new", 1).union(
                _build_signed_deltas(changes_df, "old", -1)
            )
            # Write the totals first: until the revisions are stored, a retry finds the same changes.
            merge_into(
                totals_table,
                _sum_by_tier(deltas_df),
                lambda old, new: _sum_by_tier(old.union(new)),
                batch=batch,
            )
            new_revisions_df = changes_df.select("order_id", "new.*")
            revisions_table.append(
                new_revisions_df.sortWithinPartitions(*ORDER_ID_KEY), batch
            )
        if len(revisions_table.snapshot().folders) > BATCHES_BEFORE_PRUNING:
            revisions_table.overwrite(
                get_latest_per_order(revisions_table.read()).orderBy(*ORDER_ID_KEY)
            )

    revisions_df = curated.dropna(subset="order_id").select(
        *CURRENT_REVISIONS.schema.names
    )
    return start(revisions_df, lake.checkpoint("tier_totals"), update_totals, every)


def read_tier_totals(lake: Lake) -> DataFrame:
    """Return ``order_count`` and ``value_sum`` for each tier that currently has orders."""
    value_sum = when(col("valued_orders") > 0, col("value_sum")).alias("value_sum")
    totals_df = lake.table(TIER_TOTALS).read().where(col("order_count") > 0)
    return totals_df.select("membership", "order_count", value_sum)


def _find_superseding_revisions(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each first or superseding revision as ``new``, with any revision it replaces as ``old``."""

    def build_revision_struct(alias: str) -> Column:
        sort_key = latest_first_sort_key("membership", "order_value").alias("rank")
        return struct(sort_key, "event_ts", "membership", "order_value").alias(alias)

    candidates_df = existing_df.where(build_id_range_filter(incoming_df))
    current_df = get_latest_per_order(
        candidates_df.join(incoming_df, "order_id", "left_semi")
    )
    return (
        incoming_df.select("order_id", build_revision_struct("new"))
        .join(
            current_df.select("order_id", build_revision_struct("old")),
            "order_id",
            "left",
        )
        .where(col("old").isNull() | (col("new.rank") < col("old.rank")))
    )


def _build_signed_deltas(
    changes_df: DataFrame, revision_col: str, sign: int
) -> DataFrame:
    value = col(revision_col)["order_value"].cast("bigint")
    return changes_df.where(col(revision_col).isNotNull()).select(
        col(revision_col)["membership"].alias("membership"),
        lit(sign).alias("order_count"),
        when(value.isNotNull(), sign).otherwise(0).alias("valued_orders"),
        coalesce(sign * value, lit(0)).alias("value_sum"),
    )


def _sum_by_tier(df: DataFrame) -> DataFrame:
    metric_columns = ("order_count", "valued_orders", "value_sum")
    return df.groupBy("membership").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
