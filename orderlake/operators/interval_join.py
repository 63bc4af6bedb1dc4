"""Interval joins between orders and their owner's recent membership events.

An order matches every event of the same owner from 0 to ``span`` before it, inclusive. Only
:func:`matching_pairs` generates the pairs. The other functions work from per-owner aggregates,
so they scale linearly even when an owner is a hot key on both sides of the join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
)

from orderlake.functions.clock import HOUR, MICROSECOND, period_index, shift_timestamp
from orderlake.operators.asof import asof_join
from orderlake.operators.latest import (
    deduplicate_member_events,
    get_latest_per_order,
    filter_joinable_rows,
)
from orderlake.operators.skew import HotKeys
from orderlake.schemas import ENRICHED_COLUMNS
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

# How long after a membership event its owner's orders can still match it.
MATCH_SPAN = HOUR


def time_bucket(span: timedelta) -> Column:
    """Return a row's time bucket. An event can match orders in its own bucket and the next.

    As a second join key, the bucket spreads a hot owner across tasks and avoids comparing each
    order with its owner's entire history.
    """
    return period_index("event_ts", max(span, MICROSECOND))


def bucket_member_events(
    members: DataFrame, span: timedelta, *extra_columns: str
) -> DataFrame:
    """Explode each event into one row per ``bucket`` in which it can match orders.

    Each row has the event's owner, ``membership``, ``member_ts`` and ``extra_columns``.
    """
    bucket = time_bucket(span)
    return filter_joinable_rows(members).select(
        "order_owner",
        "membership",
        col("event_ts").alias("member_ts"),
        *extra_columns,
        explode(array(bucket, bucket + 1)).alias("bucket"),
    )


def matching_pairs(
    orders: DataFrame,
    members: DataFrame,
    span: timedelta = MATCH_SPAN,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return one curated row per order and matching event. Duplicates on either side fan out.

    With ``keep_unmatched``, use a left join to keep unmatched orders and add ``is_matched``.
    """
    join_keys = {name: f"member_{name}" for name in ("order_owner", "bucket")}
    conditions = [col(left) == col(right) for left, right in join_keys.items()]
    conditions.append(
        col("event_ts").between(col("member_ts"), shift_timestamp("member_ts", span))
    )
    joined = orders.withColumn("bucket", time_bucket(span)).join(
        bucket_member_events(members, span).withColumnsRenamed(join_keys),
        conditions,
        "left" if keep_unmatched else "inner",
    )
    match_flag = (
        [col("member_ts").isNotNull().alias("is_matched")] if keep_unmatched else []
    )
    return joined.select(*ENRICHED_COLUMNS, *match_flag)


def join_distinct_tiers(
    orders: DataFrame, members: DataFrame, span: timedelta = MATCH_SPAN
) -> DataFrame:
    """Return each order row once per distinct ``membership`` among its matches.

    Within a bucket, a tier applies until its last event from the previous bucket expires, and
    from its first event in the current bucket onward. Two timestamps thus summarize its events.
    Orders already partitioned by owner and an existing ``bucket`` column are not reshuffled.
    """
    bucket = time_bucket(span)
    null_ts = lit(None).cast("timestamp")

    def build_bounds(bucket_index: Column, since: Column, until: Column) -> Column:
        return struct(
            bucket_index.alias("bucket"), since.alias("since"), until.alias("until")
        )

    event_bounds = array(
        build_bounds(bucket, col("event_ts"), null_ts),
        build_bounds(bucket + 1, null_ts, shift_timestamp("event_ts", span)),
    )
    tier_bounds = (
        filter_joinable_rows(members)
        .select("order_owner", "membership", inline(event_bounds))
        .groupBy("order_owner", "bucket", "membership")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    bucketed = (
        orders if "bucket" in orders.columns else orders.withColumn("bucket", bucket)
    )
    return (
        bucketed.join(tier_bounds, ["order_owner", "bucket"])
        .where((col("event_ts") <= col("until")) | (col("event_ts") >= col("since")))
        .select(*orders.columns, "membership")
    )


def get_latest_matched_orders(
    orders: DataFrame, members: DataFrame, span: timedelta = MATCH_SPAN
) -> DataFrame:
    """Return the processed table that joining and merging all input rows would produce."""
    return get_latest_per_order(
        join_distinct_tiers(orders, members, span).select(*ENRICHED_COLUMNS)
    )


def with_match_counts(
    orders: DataFrame, members: DataFrame, spans: Mapping[str, timedelta]
) -> DataFrame:
    """Add each order's match count for every entry in ``spans``, in a column named by its key."""
    hot_keys = HotKeys.of("order_owner", orders, members)
    events = filter_joinable_rows(members).groupBy("order_owner", "event_ts").count()
    return _count_matches(orders, events, spans, ["order_owner"], hot_keys).drop(
        "last_member_ts"
    )


def count_matches_by_tier(
    orders: DataFrame, members: DataFrame, span: timedelta
) -> DataFrame:
    """Compute ``pair_count`` and ``last_member_ts`` per distinct order row and matched tier."""
    hot_keys = HotKeys.of("order_owner", orders, members)
    counts = _count_tiers_for_regular_owners(orders, members, span, hot_keys)
    if hot_keys.lanes:
        counts = counts.unionByName(
            _count_tiers_for_hot_owners(orders, members, span, hot_keys)
        )
    pair_count = (col("copies") * col("matches")).alias("pair_count")
    return counts.select(*orders.columns, "membership", pair_count, "last_member_ts")


def with_last_membership(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Add the owner's latest ``membership`` and its ``member_ts`` as of each order's time."""
    event = struct(col("event_ts").alias("member_ts"), "membership")
    changes = deduplicate_member_events(members).withColumn("last", event)
    hot_keys = HotKeys.of("order_owner", orders, members)
    joined = asof_join(orders, changes, ["order_owner"], hot_keys, last=F.max)
    return joined.select(*orders.columns, "last.membership", "last.member_ts")


def _count_tiers_for_regular_owners(
    orders: DataFrame, members: DataFrame, span: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """Count each distinct order's ``copies`` and ``matches`` per tier, excluding hot owners.

    An order's duplicates and matches all share its owner and bucket. Every step groups by those
    two keys first, so the orders are shuffled only once.
    """
    orders, members = (
        filter_joinable_rows(df).where(~hot_keys.is_hot()) for df in (orders, members)
    )
    partition_keys = ["order_owner", "bucket"]
    # Each task holds three sorts (orders, tiers and their timeline), so triple the partition count.
    num_partitions = 3 * get_shuffle_partitions(orders.sparkSession)
    orders = orders.withColumn("bucket", time_bucket(span)).repartition(
        num_partitions, *partition_keys
    )
    events = (
        bucket_member_events(members, span)
        .repartition(num_partitions, *partition_keys)
        .select(
            *partition_keys,
            "membership",
            col("member_ts").alias("event_ts"),
            lit(1).alias("count"),
        )
    )
    order_tiers = join_distinct_tiers(
        _deduplicate_with_counts(orders, partition_keys), members, span
    )
    join_keys = [*partition_keys, "membership"]
    no_hot_keys = replace(hot_keys, lanes={})
    return _count_matches(
        order_tiers, events, {"matches": span}, join_keys, no_hot_keys
    ).drop("bucket")


def _count_tiers_for_hot_owners(
    orders: DataFrame, members: DataFrame, span: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """Count each distinct order's ``copies`` and ``matches`` per tier, for hot owners only.

    A single bucket may be too large for one task, so each step reshuffles the rows.
    """
    orders, members = (
        filter_joinable_rows(df).where(hot_keys.is_hot()) for df in (orders, members)
    )
    join_keys = ["order_owner", "membership"]
    distinct_orders = orders.groupBy(*orders.columns).agg(count("*").alias("copies"))
    # Splitting hot keys takes two passes; materialize to avoid scanning the full tables twice.
    distinct_orders = materialize(distinct_orders, "hot-orders")
    events = materialize(members.groupBy(*join_keys, "event_ts").count(), "hot-events")
    order_tiers = join_distinct_tiers(distinct_orders, events, span)
    return _count_matches(order_tiers, events, {"matches": span}, join_keys, hot_keys)


def _deduplicate_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows and count their ``copies``, using a sort a join on ``keys`` can reuse."""
    non_key_columns = [name for name in df.columns if name not in keys]
    window = Window.partitionBy(*keys, *non_key_columns).orderBy(*keys)
    numbered = df.withColumns(
        {"copies": count("*").over(window), "_copy": row_number().over(window)}
    )
    return numbered.where(col("_copy") == 1).drop("_copy")


def _count_matches(
    orders: DataFrame,
    events: DataFrame,
    spans: Mapping[str, timedelta],
    join_keys: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Count each order's matches with an as-of join against a running count of active events.

    The running count increases at each event and decreases just after its span ends. Each row
    of ``events`` represents ``count`` identical events.
    """

    def build_delta(
        change_ts: Column, member_ts: Column, signs: Mapping[str, int]
    ) -> Column:
        increments = ((col("count") * signs.get(name, 0)).alias(name) for name in spans)
        return struct(
            change_ts.alias("event_ts"), member_ts.alias("last_member_ts"), *increments
        )

    start_delta = build_delta(col("event_ts"), col("event_ts"), dict.fromkeys(spans, 1))
    end_deltas = [
        build_delta(
            shift_timestamp("event_ts", span + MICROSECOND),
            lit(None).cast("timestamp"),
            {name: -1},
        )
        for name, span in spans.items()
    ]
    deltas = events.select(*join_keys, inline(array(start_delta, *end_deltas)))
    aggregations = {"last_member_ts": F.max, **dict.fromkeys(spans, F.sum)}
    return asof_join(orders, deltas, join_keys, hot_keys, **aggregations).fillna(
        0, list(spans)
    )
