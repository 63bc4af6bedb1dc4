"""Tests for table compaction and partial overwrites."""

from math import ceil

import pytest
from orderlake.operators.corrections import delete_owners
from orderlake.operators.interval_join import matching_pairs
from orderlake.operators.replace import (
    backfill_pairs,
    overwrite_partitions,
    replace_where,
)
from orderlake.plans.staging import load, store
from orderlake.reports.matching import reconcile_join_output
from orderlake.schemas import ENRICHED_ORDER_SCHEMA, MEMBER_SCHEMA, RAW_ORDER_SCHEMA
from orderlake.session import override_conf
from orderlake.sources.table import Table, TableSpec
from tests.support import (
    assert_rows_equal,
    utc_time,
    make_enriched_order,
    get_files_by_partition,
    make_df,
    make_raw_order,
)

OLD = make_raw_order(1, "2022-12-29 10:00")
MORNING = make_raw_order(2, "09:00")
NOON = make_raw_order(3, "12:00")
ROWS = [OLD, MORNING, NOON] * 120
YEAR_PREDICATE = "ingest_year = '23'"


@pytest.fixture
def table(spark, lake) -> Table:
    """Create a table with three partitions of twelve files each. Rows within a partition are identical."""
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        store(lake.raw_orders, make_df(spark, RAW_ORDER_SCHEMA, ROWS))
    assert count_files_per_partition(lake.raw_orders) == [12, 12, 12]
    return lake.raw_orders


def count_files_per_partition(table: Table) -> list[int]:
    return [len(files) for _, files in sorted(get_files_by_partition(table).items())]


def test_replace_where_clears_matching_partitions_without_new_rows(spark, lake, table):
    files_before = get_files_by_partition(table)
    corrected_row = make_raw_order(9, "09:30")
    quarantine_table = lake.table(TableSpec("strays", RAW_ORDER_SCHEMA))
    for _ in range(2):
        replace_where(
            table,
            YEAR_PREDICATE,
            make_df(spark, RAW_ORDER_SCHEMA, [corrected_row, OLD]),
            quarantine_table,
        )
    assert_rows_equal(table.read(), [*[OLD] * 120, corrected_row])
    assert_rows_equal(quarantine_table.read(), [OLD])
    assert get_files_by_partition(table)[OLD[4:]] == files_before[OLD[4:]]

    replace_where(table, YEAR_PREDICATE, make_df(spark, RAW_ORDER_SCHEMA, []))
    assert_rows_equal(table.read(), [OLD] * 120)


def test_replace_where_fails_on_nonmatching_rows_without_quarantine_table(spark, table):
    with pytest.raises(ValueError, match="do not meet"):
        replace_where(
            table, YEAR_PREDICATE, make_df(spark, RAW_ORDER_SCHEMA, [NOON, OLD])
        )
    assert_rows_equal(table.read(), ROWS)


def test_overwrite_replaces_only_partitions_in_input(spark, table):
    files_before = get_files_by_partition(table)
    new_rows = [make_raw_order(9, "09:30"), make_raw_order(9, "15:00")]
    for _ in range(2):
        overwrite_partitions(table, make_df(spark, RAW_ORDER_SCHEMA, new_rows))
    assert_rows_equal(table.read(), [OLD, NOON] * 120 + new_rows)
    assert get_files_by_partition(table)[NOON[4:]] == files_before[NOON[4:]]


def test_backfill_clears_covered_partitions_without_matches_and_is_idempotent(
    spark, lake
):
    existing_rows = [
        make_enriched_order(7, time) for time in ("09:00", "12:00", "15:00")
    ]
    store(lake.curated, make_df(spark, ENRICHED_ORDER_SCHEMA, existing_rows))
    members_df = make_df(spark, MEMBER_SCHEMA, [("ann", "Opal", utc_time("08:30"))])
    for _ in range(2):
        backfill_pairs(
            lake.curated, make_df(spark, RAW_ORDER_SCHEMA, [MORNING, NOON]), members_df
        )
    assert_rows_equal(
        lake.curated.read(),
        [make_enriched_order(2, "09:00", "Opal"), make_enriched_order(7, "15:00")],
    )


@pytest.mark.parametrize(
    ("stored", "missing", "surplus"),
    [
        ([(1, 1), (2, 1)], 0, 0),
        ([(1, 1)] * 2, 1, 1),
        ([(1, 1)] * 3, 1, 2),
        ([(1, 7), (2, 7)], 2, 2),
    ],
)
def test_reconciliation_compares_full_rows(spark, stored, missing, surplus):
    orders_df = make_df(
        spark,
        RAW_ORDER_SCHEMA,
        [make_raw_order(1, "09:00"), make_raw_order(2, "09:00")],
    )
    members_df = make_df(spark, MEMBER_SCHEMA, [("ann", None, utc_time("08:30"))])
    curated_rows = [
        make_enriched_order(order_id, "09:00", None, value=value)
        for order_id, value in stored
    ]
    report_df = reconcile_join_output(
        orders_df, members_df, make_df(spark, ENRICHED_ORDER_SCHEMA, curated_rows)
    )
    assert_rows_equal(report_df, [(*MORNING[4:], 2, len(stored), missing, surplus)])


def test_delete_owners_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    retained_rows = [
        make_raw_order(1, "09:00", "\u212aim"),
        make_raw_order(1, "12:00", None),
        make_raw_order(1, "12:00", "kim\t"),
    ]
    store(
        lake.raw_orders,
        make_df(
            spark,
            RAW_ORDER_SCHEMA,
            [*retained_rows, make_raw_order(1, "12:00", " KIM ")],
        ),
    )
    files_before = get_files_by_partition(lake.raw_orders)
    for _ in range(2):
        delete_owners(spark, lake.root, ["Kim "])
    assert_rows_equal(lake.raw_orders.read(), retained_rows)
    assert (
        get_files_by_partition(lake.raw_orders)[MORNING[4:]]
        == files_before[MORNING[4:]]
    )
    assert lake.raw_orders.snapshot().version == 2
