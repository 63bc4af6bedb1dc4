"""Tests for streams that maintain tables. Micro-batches are replayed to simulate crash recovery."""

from pathlib import Path

import pytest

from orderlake.operators.merge import build_id_range_filter
from orderlake.schemas import (
    BROKER_RECORD_SCHEMA,
    ENRICHED_ORDER_SCHEMA,
    MEMBER_SCHEMA,
    MEMBERSHIP_TIER_SCHEMA,
    RAW_ORDER_SCHEMA,
)
from orderlake.session import override_conf
from orderlake.sources.parquet import stream_files
from orderlake.streaming import cleaning, heavy_owners, summaries, tier_totals
from orderlake.streaming.runner import start, await_queries
from tests.support import (
    assert_rows_equal,
    utc_time,
    append_parquet_file,
    make_enriched_order,
    get_files_by_partition,
    remove_last_commit,
    make_df,
    make_member_message,
    make_raw_order,
    make_order_message,
    make_broker_records,
    collect_rows,
    count_scanned_rows,
)


@pytest.fixture
def run_with_crashes(spark, lake, tmp_path):
    def run(job_name: str, start_job, schema, *batches: list[tuple]) -> None:
        for batch in batches:
            append_parquet_file(tmp_path / "input", schema, batch)
            await_queries(
                start_job(stream_files(spark, str(tmp_path / "input"), schema), lake)
            )
            remove_last_commit(lake.checkpoint(job_name))
        await_queries(
            start_job(stream_files(spark, str(tmp_path / "input"), schema), lake)
        )

    return run


def test_order_validation_accepts_or_rejects_every_message(lake, run_with_crashes):
    # The malformed message is synthetic.
    malformed = b"\xff{"
    missing_owner = make_order_message(2, "10:00", owner="")
    records = make_broker_records(
        [make_order_message(1, "10:00"), malformed, missing_owner]
    )
    run_with_crashes(
        "order_validation",
        cleaning.start_order_validation,
        BROKER_RECORD_SCHEMA,
        records,
    )
    assert_rows_equal(lake.raw_orders.read(), [(1,)], "order_id")
    rejected = lake.table(cleaning.REJECTED_ORDERS).read()
    assert_rows_equal(
        rejected,
        [(malformed, "unreadable"), (missing_owner, "no_owner")],
        "msg_value",
        "reason",
    )


def test_member_validation_rejects_unknown_tiers(spark, lake, run_with_crashes):
    tiers = make_df(spark, MEMBERSHIP_TIER_SCHEMA, [("Jade", 1)])
    unknown_tier_message = make_member_message("10:00", "jade")
    run_with_crashes(
        "member_validation",
        lambda stream, lake: cleaning.start_member_validation(stream, tiers, lake),
        BROKER_RECORD_SCHEMA,
        make_broker_records([make_member_message("10:00"), unknown_tier_message]),
    )
    assert_rows_equal(lake.raw_members.read(), [("Jade",)], "membership")
    rejected = lake.table(cleaning.REJECTED_MEMBERS).read()
    assert_rows_equal(
        rejected, [(unknown_tier_message, "unknown_tier")], "msg_value", "reason"
    )


def test_dedup_removes_late_duplicates_across_restarts(lake, run_with_crashes):
    old_message = make_order_message(1, "1999-01-01 00:00", owner=None)
    new_message = make_order_message(2, "10:00")
    batches = make_broker_records(
        [old_message, old_message, new_message]
    ), make_broker_records([old_message, make_order_message(2, "10:00", value=2)])
    run_with_crashes(
        "order_dedup", cleaning.start_order_dedup, BROKER_RECORD_SCHEMA, *batches
    )
    result_df = lake.table(cleaning.DISTINCT_ORDERS).read()
    assert_rows_equal(result_df, [(1, 1), (2, 1), (2, 2)], "order_id", "order_value")


def test_enrichment_keeps_one_row_per_message(spark, lake, run_with_crashes):
    members = make_df(
        spark,
        MEMBER_SCHEMA,
        [("ann", "Jade", utc_time("09:00")), ("ann", "Opal", utc_time("23:00"))],
    )
    run_with_crashes(
        "order_enrichment",
        lambda stream, lake: cleaning.start_order_enrichment(stream, members, lake),
        BROKER_RECORD_SCHEMA,
        make_broker_records([make_order_message(1, "10:00"), None]),
    )
    result_df = lake.table(cleaning.ENRICHED_MESSAGES).read()
    assert_rows_equal(result_df, [(0, "Opal"), (1, None)], "offset_no", "membership")


def test_late_event_does_not_overwrite_current_membership(
    spark, lake, run_with_crashes
):
    history = make_df(
        spark,
        MEMBER_SCHEMA,
        [("ann", "Flint", utc_time("08:00")), ("bo", "Amber", utc_time("08:00"))],
    )
    run_with_crashes(
        "current_memberships",
        lambda stream, lake: summaries.start_current_memberships(stream, history, lake),
        BROKER_RECORD_SCHEMA,
        make_broker_records([make_member_message("12:00", None)]),
        make_broker_records([make_member_message("11:00", "Opal")]),
    )
    result_df = lake.table(summaries.CURRENT_MEMBERSHIPS).read()
    assert_rows_equal(
        result_df, [("ann", None), ("bo", "Amber")], "order_owner", "membership"
    )


def test_batch_rewrites_only_partitions_with_updated_owners(
    spark, lake, run_with_crashes
):
    history = make_df(
        spark,
        MEMBER_SCHEMA,
        [(f"owner {n}", "Flint", utc_time("08:00")) for n in range(200)],
    )
    stale_messages = [
        make_member_message("07:00", owner=f"owner {n}") for n in range(200)
    ]
    run_with_crashes(
        "current_memberships",
        lambda stream, lake: summaries.start_current_memberships(
            stream, history, lake, groups=40
        ),
        BROKER_RECORD_SCHEMA,
        make_broker_records(
            [*stale_messages, make_member_message("09:00", owner="owner 1")]
        ),
    )
    table = lake.table(summaries.CURRENT_MEMBERSHIPS)
    assert len(table.snapshot().folders) > 30
    assert len(table.snapshot().since(table.snapshot(1)).folders) == 1
    assert_rows_equal(
        table.read().groupBy("membership").count(), [("Flint", 199), ("Jade", 1)]
    )


def test_streams_support_epoch_seconds(spark, lake, tmp_path):
    fields = (
        '"order_id": 1, "order_owner": "ann", "order_value": 1, "membership": "Jade"'
    )
    append_parquet_file(
        tmp_path / "topic",
        BROKER_RECORD_SCHEMA,
        make_broker_records([f'{{{fields}, "timestamp": 60}}'.encode()]),
    )
    stream = stream_files(spark, str(tmp_path / "topic"), BROKER_RECORD_SCHEMA)
    tiers = make_df(spark, MEMBERSHIP_TIER_SCHEMA, [("Jade", 1)])
    empty_members = make_df(spark, MEMBER_SCHEMA, [])
    await_queries(
        cleaning.start_order_validation(stream, lake, epoch_unit="seconds"),
        cleaning.start_member_validation(stream, tiers, lake, epoch_unit="seconds"),
        cleaning.start_order_dedup(stream, lake, epoch_unit="seconds"),
        cleaning.start_order_enrichment(
            stream, empty_members, lake, epoch_unit="seconds"
        ),
        summaries.start_current_memberships(
            stream, empty_members, lake, epoch_unit="seconds"
        ),
    )
    derived_specs = (
        cleaning.DISTINCT_ORDERS,
        cleaning.ENRICHED_MESSAGES,
        summaries.CURRENT_MEMBERSHIPS,
    )
    for table in (lake.raw_orders, lake.raw_members, *map(lake.table, derived_specs)):
        assert_rows_equal(table.read(), [(utc_time("1970-01-01 00:01"),)], "event_ts")


def test_coverage_skips_spans_that_ended_before_batch(spark, lake, run_with_crashes):
    old_batch, new_batch = (
        [("ann", "Jade", utc_time(f"2023-01-0{day} 10:00"))] for day in (1, 5)
    )
    run_with_crashes("coverage", summaries.start_coverage, MEMBER_SCHEMA, old_batch)
    table = lake.table(summaries.COVERAGE)
    # The old file is deliberately corrupted, so that reading it would fail the stream.
    [(path,)] = get_files_by_partition(table).values()
    Path(path.removeprefix("file:")).write_text("not a table")
    run_with_crashes("coverage", summaries.start_coverage, MEMBER_SCHEMA, new_batch)
    assert table.read("end_date = '2023-01-05'").count() == 1


def test_tier_totals_scan_only_revisions_near_batch_ids(spark, lake, run_with_crashes):
    rows = [make_enriched_order(n * 7919 % 20_000, "10:00") for n in range(20_000)]
    with override_conf(spark, {"parquet.page.row.count.limit": "100"}):
        run_with_crashes(
            "tier_totals", tier_totals.start_tier_totals, ENRICHED_ORDER_SCHEMA, rows
        )
    id_range_filter = build_id_range_filter(
        make_df(spark, ENRICHED_ORDER_SCHEMA, rows[:2])
    )
    assert (
        count_scanned_rows(
            lake.table(tier_totals.CURRENT_REVISIONS).read().where(id_range_filter)
        )
        <= 2000
    )


def test_late_order_is_counted_once_in_its_event_hour(lake, run_with_crashes):
    first_batch = [
        make_raw_order(1, "10:30", value=5),
        make_raw_order(1, "10:40", value=9),
    ]
    late_batch = [
        make_raw_order(1, "10:05", value=7),
        make_raw_order(1, "10:40", value=8),
    ]
    run_with_crashes(
        "hourly_values",
        summaries.start_hourly_values,
        RAW_ORDER_SCHEMA,
        first_batch,
        late_batch,
    )
    (hourly_row,) = collect_rows(lake.table(summaries.HOURLY_VALUES).read())
    assert hourly_row[:8] == ("ann", utc_time("10:00"), 4, 29, 7, 8, 5, 9)


def test_late_event_merges_spans_with_different_end_dates(lake, run_with_crashes):
    def make_events(*times: str) -> list[tuple]:
        return [("ann", "Jade", utc_time(time)) for time in times]

    next_day_hours = [f"2023-01-04 {hour:02}:00" for hour in range(24)]
    batches = make_events("20:00", "22:00", "23:00", *next_day_hours), make_events(
        "21:00"
    )
    run_with_crashes("coverage", summaries.start_coverage, MEMBER_SCHEMA, *batches)
    spans = lake.table(summaries.COVERAGE).read().drop("end_date")
    assert_rows_equal(
        spans, [("ann", utc_time("20:00"), utc_time("2023-01-05 00:00"), 28)]
    )


@pytest.mark.parametrize(("prune_after", "remembered"), [(9, 3), (1, 2)])
def test_revised_order_is_retracted_from_previous_tier(
    lake, run_with_crashes, monkeypatch, prune_after, remembered
):
    monkeypatch.setattr(tier_totals, "BATCHES_BEFORE_PRUNING", prune_after)
    first_batch = [
        make_enriched_order(1, "10:00", "Flint", value=5),
        make_enriched_order(2, "10:00", "Jade", value=7),
    ]
    second_batch = [
        make_enriched_order(1, "11:00", "Opal", value=None),
        make_enriched_order(2, "09:00", "Amber", value=1),
    ]
    run_with_crashes(
        "tier_totals",
        tier_totals.start_tier_totals,
        ENRICHED_ORDER_SCHEMA,
        first_batch,
        second_batch,
    )
    assert_rows_equal(
        tier_totals.read_tier_totals(lake), [("Opal", 1, None), ("Jade", 1, 7)]
    )
    assert lake.table(tier_totals.CURRENT_REVISIONS).read().count() == remembered


def test_update_mode_emits_only_changed_aggregates(run_with_crashes):
    updates_by_batch = {}

    def start_counts(stream, lake):
        def record_batch(batch_df, batch) -> None:
            updates_by_batch[batch.number] = sorted(collect_rows(batch_df))

        counts = stream.groupBy("order_id").count()
        return start(
            counts, lake.checkpoint("counts"), record_batch, output_mode="update"
        )

    batches = [make_raw_order(1, "10:00"), make_raw_order(2, "10:00")], [
        make_raw_order(1, "11:00")
    ]
    run_with_crashes("counts", start_counts, RAW_ORDER_SCHEMA, *batches)
    assert updates_by_batch == {0: [(1, 1), (2, 1)], 1: [(1, 2)]}


def test_detects_heavy_hitter_with_bounded_counters(lake, run_with_crashes):
    def make_batch(owners: list[str]) -> list[tuple]:
        return make_broker_records(
            make_order_message(1, "10:00", owner) for owner in owners
        )

    num_counters = 9
    infrequent_owners = [f"owner {n}" for n in range(200)]
    run_with_crashes(
        "owner_counters",
        lambda stream, lake: heavy_owners.start_owner_counters(
            stream, lake, num_counters
        ),
        BROKER_RECORD_SCHEMA,
        make_batch(["big"] * 100 + infrequent_owners[:100]),
        make_batch(infrequent_owners[100:] * 3),
    )
    assert lake.table(heavy_owners.OWNER_COUNTERS).read().count() <= num_counters + 1
    ((owner, estimate, total),) = collect_rows(heavy_owners.read_heavy_owners(lake))
    assert (owner, total) == ("big", 500)
    assert 100 - total / (num_counters + 1) <= estimate <= 100
