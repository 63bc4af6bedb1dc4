"""Tests for batch operators against brute-force results, with and without hot-key splitting."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from orderlake.functions.clock import HOUR, MINUTE, hour_columns, period_start
from orderlake.functions.numbers import ceil_div, floor_div
from orderlake.operators import interval_join, timeline
from orderlake.operators.components import find_connected_components
from orderlake.operators.skew import HotKeys
from orderlake.operators.thinning import throttle_member_events
from orderlake.schemas import (
    MEMBER_SCHEMA,
    MEMBER_COLUMNS,
    ORDER_SCHEMA,
    RAW_ORDER_SCHEMA,
)
from tests.support import assert_rows_equal, utc_time, make_df, get_ingest_partition

START = utc_time("00:00")
OWNERS = ["hot", "hot", "hot", "hot", None, "", *"abcdefghijklmnop"]


def generate_random_time(rng: Random, hours: int = 6):
    """Return a timestamp on or near a quarter hour, to exercise ties and interval boundaries."""
    jitter_micros = rng.choice([0, 0, 0, 1, -1, 20_000_000])
    return (
        START
        + rng.randrange(4 * hours) * 15 * MINUTE
        + timedelta(microseconds=jitter_micros)
    )


def generate_join_inputs(rng: Random) -> tuple[list[tuple], list[tuple]]:
    def generate_nullable_time():
        return None if rng.random() < 0.1 else generate_random_time(rng)

    orders = [
        (
            n,
            rng.choice(OWNERS),
            1,
            generate_nullable_time(),
            *get_ingest_partition(START),
        )
        for n in range(300)
    ]
    orders += [
        (n, "hot", 1, START + HOUR, *get_ingest_partition(START))
        for n in range(300, 450)
    ]
    tiers = ["Jade", "Opal", None]
    return orders, [
        (rng.choice(OWNERS), rng.choice(tiers), generate_nullable_time())
        for _ in range(200)
    ]


def find_preceding_events(
    order: tuple, members: list[tuple], lookback: timedelta
) -> list[tuple]:
    _, owner, _, time, *_ = order
    if owner is None or time is None:
        return []
    return [
        m for m in members if m[0] == owner and m[2] and time - lookback <= m[2] <= time
    ]


@pytest.mark.parametrize("span", [timedelta(), 45 * MINUTE])
def test_interval_join_pairs_and_match_counts(spark, any_size, span):
    orders, members = generate_join_inputs(Random(1))
    input_dfs = make_df(spark, RAW_ORDER_SCHEMA, orders), make_df(
        spark, MEMBER_SCHEMA, members
    )
    matches = {
        order[0]: find_preceding_events(order, members, span) for order in orders
    }
    pairs = [
        (order_id, tier, time)
        for order_id, events in matches.items()
        for _, tier, time in events
    ]

    expected = [pair[:2] for pair in pairs]
    assert_rows_equal(
        interval_join.matching_pairs(*input_dfs, span),
        expected,
        "order_id",
        "membership",
    )
    counts_df = interval_join.with_match_counts(*input_dfs, {"found": span})
    assert_rows_equal(
        counts_df,
        [(order_id, len(events)) for order_id, events in matches.items()],
        "order_id",
        "found",
    )
    expected_by_tier = [
        (*key, count, max(pair[2] for pair in pairs if pair[:2] == key))
        for key, count in Counter(expected).items()
    ]
    columns = "order_id", "membership", "pair_count", "last_member_ts"
    assert_rows_equal(
        interval_join.count_matches_by_tier(*input_dfs, span),
        expected_by_tier,
        *columns,
    )


def test_counts_by_tier_group_duplicates_and_nulls_across_buckets(spark, any_size):
    orders = [(9, "hot", 1, utc_time("05:00"))] * 200
    members, expected = [], []
    for owner in ("hot", "ann", "", None):
        orders += [(None, owner, None, utc_time("11:10"))] * 3
        orders += [
            (1, owner, 1, utc_time("11:10")),
            (1, owner, 2, utc_time("11:10")),
            (1, owner, 1, None),
        ]
        members += [
            (owner, None, utc_time(time))
            for time in ("10:09", "10:10", "10:10", "11:05")
        ]
        members += [(owner, "Jade", utc_time("11:11")), (owner, "Jade", None)]
    for owner in ("hot", "ann", ""):
        for order_id, value, pair_count in [(None, None, 9), (1, 1, 3), (1, 2, 3)]:
            expected.append(
                (
                    order_id,
                    owner,
                    value,
                    utc_time("11:10"),
                    None,
                    pair_count,
                    utc_time("11:05"),
                )
            )

    orders = make_df(spark, ORDER_SCHEMA, orders)
    members = make_df(spark, MEMBER_SCHEMA, members)
    assert_rows_equal(
        interval_join.count_matches_by_tier(orders, members, HOUR), expected
    )
    assert_rows_equal(
        interval_join.count_matches_by_tier(orders, members.limit(0), HOUR), []
    )


def test_as_of_join_returns_latest_membership_for_each_order(spark, any_size):
    orders, members = generate_join_inputs(Random(2))

    def get_latest_membership(order: tuple) -> tuple:
        preceding_events = find_preceding_events(order, members, timedelta(days=9))
        ranked = sorted(
            preceding_events, key=lambda m: (START - m[2], m[1] is None, m[1])
        )
        return order[0], *(ranked[0][1:] if ranked else (None, None))

    input_dfs = make_df(spark, RAW_ORDER_SCHEMA, orders), make_df(
        spark, MEMBER_SCHEMA, members
    )
    joined_df = interval_join.with_last_membership(*input_dfs)
    assert_rows_equal(
        joined_df,
        map(get_latest_membership, orders),
        "order_id",
        "membership",
        "member_ts",
    )


def test_event_time_scan_computes_lag_lead_and_running_aggregates(spark, any_size):
    rng = Random(3)
    event_keys = {
        (rng.choice(OWNERS) or "", generate_random_time(rng)) for _ in range(400)
    }
    rows = sorted(
        (*event_key, rng.randrange(-50, 50)) for event_key in sorted(event_keys)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [row[2] for row in group]
        for i, row in enumerate(group):
            preceding, following = values[:i], values[i + 1 :]
            lag_lead = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append(
                (
                    *row,
                    *lag_lead,
                    sum(preceding),
                    sum(following),
                    max(preceding, default=None),
                )
            )

    events_df = make_df(spark, "owner string, event_ts timestamp, value int", rows)
    scanned_df = timeline.scan_by_event_time(
        events_df,
        HotKeys.of("owner", events_df),
        last=timeline.previous_row("value"),
        next=timeline.next_row("value"),
        earlier=timeline.sum_before(col("value")),
        later=timeline.sum_after(col("value")),
        peak=timeline.max_before(col("value")),
    )
    flattened_df = scanned_df.withColumns(
        {name: col(name)["value"] for name in ("last", "next")}
    )
    assert_rows_equal(flattened_df, expected)


def test_throttle_window_starts_at_last_retained_event_in_long_runs(spark, any_size):
    rng = Random(4)
    tiers = ["Jade"] * 40 + ["Opal", None]
    members = [
        (rng.choice(OWNERS), rng.choice(tiers), generate_random_time(rng, 12))
        for _ in range(600)
    ]
    members += [("steady", "Jade", START + 7 * n * MINUTE) for n in range(300)]

    expected = []
    events_with_owner = [event for event in members if event[0] is not None]
    for owner, tier, time in sorted(
        events_with_owner, key=lambda m: (m[0], m[2], m[1] is None, m[1])
    ):
        if (
            expected
            and (expected[-1][0], expected[-1][2]) == (owner, tier)
            and time < expected[-1][1] + HOUR
        ):
            expected[-1][3] += 1
        else:
            expected.append([owner, time, tier, 0])

    throttled_df = throttle_member_events(make_df(spark, MEMBER_SCHEMA, members))
    assert_rows_equal(throttled_df, map(tuple, expected))
    second_pass_df = throttle_member_events(throttled_df.select(*MEMBER_COLUMNS))
    assert_rows_equal(second_pass_df, [(*row[:3], 0) for row in expected])


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = Random(5).sample(range(1000), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    ring = nodes[150:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring + ring[:2]),
    ]
    edges_df = make_df(
        spark, "node int, root int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert_rows_equal(find_connected_components(edges_df), expected)


def test_integer_division_is_exact_beyond_53_bits_and_for_negatives(spark):
    values = [0, 6, 7, -1, -7, -8, 2**62 + 1]
    numbers_df = make_df(spark, "n bigint", [(value,) for value in values])
    quotients_df = numbers_df.select(
        floor_div(numbers_df.n, 7).alias("a"), ceil_div(numbers_df.n, 7).alias("b")
    )
    assert_rows_equal(quotients_df, [(value // 7, -(-value // 7)) for value in values])


def test_truncates_to_utc_hour_before_and_after_epoch(spark):
    times = [
        utc_time("1969-12-31 23:59:59.999999"),
        utc_time("2000-02-29 05:30"),
        utc_time("9999-12-31 23:59"),
    ]
    df = make_df(spark, "time timestamp", [(time,) for time in times])
    truncated_df = df.withColumns(
        {**hour_columns("time"), "time": period_start("time", HOUR)}
    )
    assert_rows_equal(
        truncated_df,
        [
            (t.replace(minute=0, second=0, microsecond=0), *get_ingest_partition(t))
            for t in times
        ],
    )
