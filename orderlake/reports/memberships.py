"""Reports on membership tier history and transitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from orderlake.operators.latest import deduplicate_member_events
from orderlake.operators.skew import HotKeys
from orderlake.operators.timeline import (
    next_row,
    previous_row,
    scan_by_event_time,
    materialize_if_skewed,
    sum_after,
)


def build_tier_periods(members: DataFrame) -> DataFrame:
    """Collapse each owner's consecutive events with the same tier into validity periods."""
    hot_keys = HotKeys.of("order_owner", members)
    events = scan_by_event_time(
        deduplicate_member_events(members.dropna(subset="membership")),
        hot_keys,
        last=previous_row("membership"),
        later=sum_after(lit(1)),
    )
    period_starts = events.where(
        ~col("last.membership").eqNullSafe(col("membership"))
    ).drop("last")
    periods = scan_by_event_time(
        materialize_if_skewed(period_starts, hot_keys),
        hot_keys,
        successor=next_row("event_ts", "later"),
    )
    events_after_period = coalesce(col("successor.later") + 1, lit(0))
    return periods.select(
        "order_owner",
        col("event_ts").alias("valid_from"),
        col("successor.event_ts").alias("valid_to"),
        "membership",
        (col("later") + 1 - events_after_period).alias("event_count"),
    )


def count_tier_transitions(members: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count transitions and distinct owners per pair of known tiers, including self-transitions."""
    events = deduplicate_member_events(
        members.join(tiers, "membership", "left_semi")
    ).join(tiers, "membership")
    hot_keys = HotKeys.of("order_owner", members)
    transitions = scan_by_event_time(
        events, hot_keys, last=previous_row("membership", "tier_rank")
    )
    rank = col("tier_rank")
    prev_rank = col("last.tier_rank")
    direction = (
        when(rank > prev_rank, "up").when(rank < prev_rank, "down").otherwise("same")
    )
    return (
        transitions.dropna(subset="last")
        .groupBy(
            col("last.membership").alias("from_tier"),
            col("membership").alias("to_tier"),
            direction.alias("direction"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("order_owner").alias("owner_count"),
        )
    )
