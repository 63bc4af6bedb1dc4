"""Join diagnostics for unmatched rows, fan-out and key skew. None generates the joined pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from orderlake.functions.clock import HOUR, shift_timestamp
from orderlake.functions.numbers import sum_or_zero
from orderlake.operators.asof import asof_join
from orderlake.operators.interval_join import (
    MATCH_SPAN,
    count_matches_by_tier,
    with_match_counts,
)
from orderlake.operators.latest import filter_joinable_rows
from orderlake.operators.skew import HotKeys
from orderlake.schemas import (
    ENRICHED_COLUMNS,
    INGEST_COLUMNS,
    ORDER_COLUMNS,
    RAW_ORDER_COLUMNS,
)
from orderlake.sources.scratch import materialize

_MIN_SENTINEL_MICROS = -(1 << 62)


def find_unmatched_orders(
    orders: DataFrame, members: DataFrame, span: timedelta = MATCH_SPAN
) -> DataFrame:
    """Return the order rows that match no membership event, each with a ``reason``."""
    # Add a sentinel row with a null member_ts before each owner's events, so the as-of join can
    # distinguish an early order from an unknown owner.
    states = array(
        struct("event_ts", col("event_ts").alias("member_ts")),
        struct(
            timestamp_micros(lit(_MIN_SENTINEL_MICROS)).alias("event_ts"),
            lit(None).cast("timestamp").alias("member_ts"),
        ),
    )
    history = (
        filter_joinable_rows(members).select("order_owner", inline(states)).distinct()
    )
    joined = asof_join(
        orders.select(*ORDER_COLUMNS),
        history.withColumn("known", lit(True)),
        ["order_owner"],
        HotKeys.of("order_owner", orders, members),
        known=F.max,
        member_ts=F.max,
    )
    reason = (
        when(col("order_owner").isNull(), "no_owner")
        .when(col("event_ts").isNull(), "no_time")
        .when(col("known").isNull(), "unknown_owner")
        .when(col("member_ts").isNull(), "too_early")
        .when(col("event_ts") > shift_timestamp("member_ts", span), "lapsed")
    )
    return joined.select(*ORDER_COLUMNS, reason.alias("reason")).dropna(subset="reason")


def compute_fanout_by_range(
    orders: DataFrame, members: DataFrame, range_hours: Sequence[int]
) -> DataFrame:
    """Compute the distribution of matches per order row for each candidate join range."""
    match_counts = with_match_counts(
        orders.select("order_owner", "order_value", "event_ts"),
        members,
        {f"within_{hours}": hours * HOUR for hours in range_hours},
    )
    range_structs = [
        struct(
            lit(hours).alias("range_hours"), col(f"within_{hours}").alias("match_count")
        )
        for hours in range_hours
    ]
    return (
        match_counts.select("order_value", inline(array(*range_structs)))
        .groupBy("range_hours", "match_count")
        .agg(count("*").alias("order_rows"), F.sum("order_value").alias("value_sum"))
    )


def compute_owner_skew(
    orders: DataFrame, members: DataFrame, span: timedelta = MATCH_SPAN
) -> DataFrame:
    """Compute each owner's row counts on both join sides, pair count and share of all pairs."""
    match_counts = with_match_counts(
        orders.select("order_owner", "event_ts"), members, {"pairs": span}
    )
    combined = match_counts.select("order_owner", "pairs").unionByName(
        members.select("order_owner"), allowMissingColumns=True
    )
    owner_stats = combined.groupBy("order_owner").agg(
        count("pairs").alias("order_rows"),
        count_if(col("pairs").isNull()).alias("member_rows"),
        sum_or_zero("pairs").alias("pair_count"),
    )
    owner_stats = materialize(owner_stats, "owner-skew")
    pair_share = try_divide("pair_count", owner_stats.agg(F.sum("pair_count")).scalar())
    return owner_stats.withColumn("pair_share", coalesce(pair_share, lit(0.0)))


def reconcile_join_output(
    orders: DataFrame,
    members: DataFrame,
    curated: DataFrame,
    span: timedelta = MATCH_SPAN,
) -> DataFrame:
    """Reconcile the expected join output with ``curated`` for each ingest hour of ``orders``.

    Rows are compared on all columns, counting duplicates, so a row with stale values counts as
    both a missing pair and a surplus pair. The streaming join silently drops late rows; this
    report identifies the hours to backfill.
    """
    partition_cols = list(INGEST_COLUMNS)
    orders = orders.select(*RAW_ORDER_COLUMNS)
    expected = count_matches_by_tier(orders, members, span).select(
        *ENRICHED_COLUMNS, "pair_count"
    )
    combined = expected.unionByName(
        curated.select(*ENRICHED_COLUMNS), allowMissingColumns=True
    )
    row_counts = combined.groupBy(*ENRICHED_COLUMNS).agg(
        sum_or_zero("pair_count").alias("expected"),
        count_if(isnull("pair_count")).alias("stored"),
    )
    count_diff = col("expected") - col("stored")
    hourly_counts = row_counts.groupBy(partition_cols).agg(
        sum_or_zero("expected").alias("expected_pairs"),
        sum_or_zero("stored").alias("stored_pairs"),
        sum_or_zero(count_diff, where=count_diff > 0).alias("missing_pairs"),
        sum_or_zero(-count_diff, where=count_diff < 0).alias("surplus_pairs"),
    )
    return (
        orders.select(partition_cols)
        .distinct()
        .join(hourly_counts, partition_cols, "left")
        .fillna(0)
    )
