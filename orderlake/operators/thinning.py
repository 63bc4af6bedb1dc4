"""Throttling of membership events that repeat the same tier within a cooldown period.

Whether an event is kept depends on the last *kept* event, which suggests a sequential loop over
each owner's events. To avoid processing a hot owner in a single task, each event is linked to
its successor: the next event to keep if this one is kept. The links are then traversed by
pointer jumping, starting from the events that are always kept.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from orderlake.functions.clock import HOUR, shift_timestamp
from orderlake.functions.keys import asc_sort_key
from orderlake.operators.latest import filter_joinable_rows
from orderlake.operators.skew import HotKeys
from orderlake.operators.timeline import (
    max_before,
    previous_row,
    scan,
    materialize_if_skewed,
    sum_after,
    time_slice,
)
from orderlake.sources.scratch import materialize

# ``rest`` counts the owner's rows from this event to the end. It identifies the event within its
# owner, and the difference between two values is the distance between the events in rows.
_EVENT_KEY = ["order_owner", "rest"]


def throttle_member_events(members: DataFrame, cooldown: timedelta = HOUR) -> DataFrame:
    """Keep events that change the tier or occur at least ``cooldown`` after the last kept event.

    ``dropped_rows`` counts the rows dropped between each kept event and the next.
    """
    hot_keys = HotKeys.of("order_owner", members)
    events = materialize_if_skewed(
        _number_events(members, cooldown, hot_keys), hot_keys
    )
    events = materialize(_with_successors(events, cooldown, hot_keys), "thinning")
    reachable = _find_reachable_events(events).withColumn("reached", lit(True))
    dropped_count = (col("rest") - col("successor") - 1).alias("dropped_rows")
    return (
        events.join(reachable, _EVENT_KEY, "left")
        .where(col("certain") | col("reached"))
        .select("order_owner", "event_ts", "membership", dropped_count)
    )


def _number_events(
    members: DataFrame, cooldown: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate events, number them with ``rest`` and flag those always kept as ``certain``."""
    events = (
        filter_joinable_rows(members)
        .groupBy("order_owner", "event_ts", "membership")
        .count()
    )
    scanned = scan(
        events,
        ["order_owner"],
        asc_sort_key("event_ts", "membership"),
        time_slice("event_ts"),
        hot_keys,
        before=previous_row("event_ts", "membership"),
        later_rows=sum_after(col("count")),
    )
    always_keep = (
        col("before").isNull()
        | ~col("before.membership").eqNullSafe(col("membership"))
        | (col("event_ts") >= shift_timestamp("before.event_ts", cooldown))
    )
    return scanned.withColumns(
        {"rest": col("count") + col("later_rows"), "certain": always_keep}
    )


def _with_successors(
    events: DataFrame, cooldown: timedelta, hot_keys: HotKeys
) -> DataFrame:
    """Add the ``successor`` (0 if none), and a ``link`` to it unless it is already ``certain``.

    The successor is the next ``certain`` event or the first event after the cooldown, whichever
    comes first. One reverse chronological scan finds both, using a probe row at each cooldown end.
    """
    scan_points = posexplode(
        array("event_ts", shift_timestamp("event_ts", cooldown))
    ).alias("probe", "at")
    is_event = col("probe") == 0
    scanned = scan(
        events.select(*_EVENT_KEY, "event_ts", "membership", "certain", scan_points),
        ["order_owner"],
        struct(-unix_micros("at"), "probe", "rest"),
        -time_slice("at"),
        hot_keys,
        next_event=max_before(when(is_event, col("rest"))),
        next_certain=max_before(when(is_event & col("certain"), col("rest"))),
    )
    next_certain = coalesce(F.max(when(is_event, col("next_certain"))), lit(0))
    after_cooldown = F.max(when(~is_event, col("next_event")))
    return scanned.groupBy(*_EVENT_KEY, "event_ts", "membership", "certain").agg(
        greatest(next_certain, after_cooldown).alias("successor"),
        when(after_cooldown > next_certain, after_cooldown).alias("link"),
    )


def _find_reachable_events(events: DataFrame) -> DataFrame:
    """Find the events reachable from a ``certain`` event. Each pass doubles the jump distance."""
    has_link = col("link").isNotNull()
    nodes = events.where(has_link).select(
        *_EVENT_KEY, "link", col("certain").alias("kept")
    )
    while not nodes.where(col("kept") & has_link).isEmpty():
        edges = nodes.where(has_link)
        next_hops = edges.selectExpr("order_owner", "rest AS link", "link AS target")
        two_hop_edges = edges.join(next_hops, ["order_owner", "link"]).select(
            *_EVENT_KEY, "target"
        )
        endpoints = explode(array_compact(array("rest", "link"))).alias("rest")
        reachable = nodes.where("kept").select("order_owner", endpoints, "kept")
        nodes = materialize(
            two_hop_edges.unionByName(reachable, allowMissingColumns=True)
            .groupBy(*_EVENT_KEY)
            .agg(F.max("target").alias("link"), bool_or("kept").alias("kept")),
            "thinning",
        )
    return nodes.where("kept").select(*_EVENT_KEY)
