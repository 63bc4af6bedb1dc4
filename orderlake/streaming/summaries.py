"""Streaming queries that maintain summary tables regardless of late data or batch boundaries.

Late rows must never be dropped, so streaming state could never be evicted. Instead, each
micro-batch is reduced to partial aggregates that are merged into the affected table partitions.
"""

from bisect import bisect_left
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from orderlake.functions.clock import (
    DAY,
    HOUR,
    period_index,
    period_start,
    shift_timestamp,
    utc_date,
)
from orderlake.functions.keys import OWNER_GROUPS, latest_first_sort_key, owner_group
from orderlake.operators.interval_join import MATCH_SPAN
from orderlake.operators.latest import current_memberships, filter_joinable_rows
from orderlake.operators.merge import cached, merge_into, own_partitions
from orderlake.operators.messages import parse_members
from orderlake.schemas import MEMBER_COLUMNS, RAW_MEMBER_SCHEMA, build_schema
from orderlake.sources.lake import Lake
from orderlake.sources.partitions import Partition
from orderlake.sources.table import Batch, Snapshot, TableSpec
from orderlake.streaming.runner import start

CURRENT_MEMBERSHIPS = TableSpec(
    "current_memberships", RAW_MEMBER_SCHEMA, ("owner_group",)
)
HOURLY_VALUES = TableSpec(
    "hourly_values",
    build_schema(
        order_owner=StringType(),
        hour_start=TimestampType(),
        row_count=LongType(),
        value_sum=LongType(),
        open_value=IntegerType(),
        close_value=IntegerType(),
        low_value=IntegerType(),
        high_value=IntegerType(),
        open_ts=TimestampType(),
        close_ts=TimestampType(),
        event_date=DateType(),
    ),
    ("event_date",),
)
COVERAGE = TableSpec(
    "coverage",
    build_schema(
        order_owner=StringType(),
        span_start=TimestampType(),
        span_end=TimestampType(),
        row_count=LongType(),
        end_date=DateType(),
    ),
    ("end_date",),
)


def start_current_memberships(
    records: DataFrame,
    history: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    epoch_unit: str = "millis",
    groups: int = OWNER_GROUPS,
) -> StreamingQuery:
    """Upsert each owner's latest event into ``CURRENT_MEMBERSHIPS``, seeded from ``history``.

    A micro-batch rewrites only the owner groups with changed rows. The number of ``groups`` is
    fixed when the table is first used; set it above the number of owners in a typical batch.
    """
    target = lake.table(CURRENT_MEMBERSHIPS)
    group_col = owner_group(target.root.decided_once("_owner_groups", lambda: groups))

    def get_latest_events(df: DataFrame) -> DataFrame:
        return current_memberships(df).withColumn("owner_group", group_col)

    def merge_events(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_events(existing.union(updates))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(get_latest_events(batch_df)) as events:
            merge_into(
                target,
                _filter_newer_events(target.snapshot(), events),
                merge_events,
                batch=batch,
            )

    upsert_batch(history, Batch("history", 0))
    events = parse_members(records, epoch_unit).select(*MEMBER_COLUMNS)
    return start(events, lake.checkpoint("current_memberships"), upsert_batch, every)


def start_hourly_values(
    orders: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the count, sum and open/high/low/close order values per owner and hour."""
    target = lake.table(HOURLY_VALUES)
    partial_aggregates = filter_joinable_rows(
        orders.dropna(subset="order_value")
    ).select(
        "order_owner",
        period_start("event_ts", HOUR).alias("hour_start"),
        lit(1).alias("row_count"),
        col("order_value").alias("value_sum"),
        *(
            col("order_value").alias(f"{prefix}_value")
            for prefix in ("open", "close", "low", "high")
        ),
        *(col("event_ts").alias(f"{prefix}_ts") for prefix in ("open", "close")),
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_into(
            target,
            _aggregate_by_hour(batch_df),
            lambda existing, updates: _aggregate_by_hour(existing.union(updates)),
            batch=batch,
        )

    return start(
        partial_aggregates, lake.checkpoint("hourly_values"), upsert_batch, every
    )


def start_coverage(
    members: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the contiguous time spans in which each owner's orders would match a membership."""
    target = lake.table(COVERAGE)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Events in the same period always share a span, so pre-aggregate them before the shuffle.
        new_spans = batch_df.groupBy(
            "order_owner", period_index("event_ts", MATCH_SPAN).alias("period")
        ).agg(
            F.min("event_ts").alias("span_start"),
            shift_timestamp(F.max("event_ts"), MATCH_SPAN).alias("span_end"),
            count("*").alias("row_count"),
        )
        new_spans = new_spans.drop("period").withColumn(
            "end_date", utc_date("span_end")
        )
        merge_into(target, new_spans, _merge_spans, _find_overlapping_partitions, batch)

    events = filter_joinable_rows(members).select("order_owner", "event_ts")
    return start(events, lake.checkpoint("coverage"), upsert_batch, every)


def _filter_newer_events(stored: Snapshot, events: DataFrame) -> DataFrame:
    """Return events that supersede their owner's stored event or belong to a new owner."""
    sort_key = latest_first_sort_key("membership")
    existing = stored.only(own_partitions(stored, events)).read()
    existing = existing.join(events, "order_owner", "left_semi").select(
        "order_owner", sort_key.alias("held")
    )
    is_newer = isnull("held") | (sort_key < col("held"))
    return events.join(existing, "order_owner", "left").where(is_newer).drop("held")


def _aggregate_by_hour(partial_aggregates: DataFrame) -> DataFrame:
    earliest = F.min(struct("open_ts", "open_value"))
    latest = F.min(struct(-unix_micros("close_ts"), "close_value"))
    hourly = partial_aggregates.groupBy("order_owner", "hour_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_sum").alias("value_sum"),
        earliest["open_value"].alias("open_value"),
        latest["close_value"].alias("close_value"),
        F.min("low_value").alias("low_value"),
        F.max("high_value").alias("high_value"),
        F.min("open_ts").alias("open_ts"),
        F.max("close_ts").alias("close_ts"),
    )
    return hourly.withColumn("event_date", utc_date("hour_start"))


def _merge_spans(stored: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Each owner has at most two spans per hour to sort."""
    owner_window = Window.partitionBy("order_owner").orderBy("span_start")
    covered_until = F.max("span_end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = covered_until.isNull() | (covered_until < col("span_start"))
    return (
        stored.unionByName(new_spans)
        .withColumn("opened", when(starts_new_span, col("span_start")))
        .withColumn("span_start", F.max("opened").over(owner_window))
        .groupBy("order_owner", "span_start")
        .agg(F.max("span_end").alias("span_end"), F.sum("row_count").alias("row_count"))
        .withColumn("end_date", utc_date("span_end"))
    )


def _find_overlapping_partitions(
    stored: Snapshot, new_spans: DataFrame
) -> set[Partition]:
    """Return the new spans' partitions plus stored partitions with spans overlapping their days."""
    boundary_days = array(
        period_index("span_start", DAY), period_index("span_end", DAY)
    )
    days = sorted(
        day for (day,) in new_spans.select(explode(boundary_days)).distinct().collect()
    )
    if not days:
        return set()
    recent = stored.where(unix_date("end_date") >= days[0])
    day_ranges = recent.read().groupBy(col("end_date").cast("string"))
    day_ranges = day_ranges.agg(
        F.min(boundary_days[0]), F.max(boundary_days[1])
    ).collect()
    overlapping = {
        (date,)
        for date, first_day, last_day in day_ranges
        if bisect_left(days, first_day) < bisect_left(days, last_day + 1)
    }
    return overlapping | own_partitions(stored, new_spans)
