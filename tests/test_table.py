"""Tests that table writes are atomic, idempotent per batch, and safe with concurrent writers."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType
from orderlake.operators.replace import replace_where
from orderlake.plans.staging import store
from orderlake.schemas import INGEST_COLUMNS, MEMBER_SCHEMA, RAW_ORDER_SCHEMA
from orderlake.session import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.table import Batch, ConcurrentRewriteError, Table, TableSpec
from orderlake.streaming.runner import drain
from tests.support import (
    assert_rows_equal,
    inject_task_failure,
    get_files_by_partition,
    make_df,
    make_raw_order,
)

EARLY = make_raw_order(1, "2022-03-15 05:00")
LATE = make_raw_order(2, "10:00")


@pytest.fixture
def orders(spark):
    return lambda *rows: make_df(spark, RAW_ORDER_SCHEMA, rows)


@pytest.fixture
def table(lake, orders) -> Table:
    store(lake.raw_orders, orders(EARLY, LATE))
    return lake.raw_orders


@pytest.fixture
def streamed(lake, table):
    """Return a function that streams the table's pending rows to a sink table and reads it."""
    sink_table = lake.table(TableSpec("copy", RAW_ORDER_SCHEMA))
    checkpoint = lake.checkpoint("copy")

    def sync_and_read():
        drain(table.stream(checkpoint), checkpoint, sink_table.append)
        return sink_table.read()

    return sync_and_read


def crash(*_):
    raise OSError("crash")


def test_new_table_is_empty_with_full_schema(lake):
    assert lake.raw_orders.read().schema == RAW_ORDER_SCHEMA
    assert lake.raw_orders.read().isEmpty()
    assert lake.raw_orders.read(where="ingest_year = '22'").isEmpty()


def test_create_on_existing_table_preserves_rows_and_leading_zeros(spark, table):
    reopened_table = Table.create(
        spark, table.root.location, RAW_ORDER_SCHEMA, INGEST_COLUMNS
    )
    assert_rows_equal(reopened_table.read(), [EARLY, LATE])


def test_create_rejects_conflicting_table_definition(spark, table):
    with pytest.raises(ValueError, match="holds"):
        Table.create(spark, table.root.location, MEMBER_SCHEMA)


def test_opening_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, str(tmp_path))


def test_read_with_predicate_prunes_partitions(table):
    df = table.read(where="ingest_year = '22'")
    assert_rows_equal(df, [EARLY])
    assert ["ingest_year=22" in path for path in df.inputFiles()] == [True]


def test_empty_append_is_noop(table, orders):
    snapshot_before = table.snapshot()
    table.append(orders(), Batch("writer", 0))
    assert table.snapshot() == snapshot_before
    assert table.unused_files().isEmpty()


def test_append_is_idempotent_per_writer_and_batch(table, orders):
    applied = [
        table.append(orders(LATE), Batch(writer, 0))
        for writer in ("one", "one", "other")
    ]
    assert applied == [True, False, True]
    assert_rows_equal(table.read(), [EARLY, LATE, LATE, LATE])


def test_retry_completes_append_that_failed_before_commit(table, orders, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(Table, "_publish", crash)
        table.append(orders(LATE), Batch("writer", 0))
    assert_rows_equal(table.read(), [EARLY, LATE])

    table.append(orders(LATE), Batch("writer", 0))
    assert_rows_equal(table.read(), [EARLY, LATE, LATE])
    assert table.unused_files().isEmpty()


@pytest.mark.parametrize("change", [store, Table.overwrite])
def test_failed_write_leaves_table_unchanged(table, orders, change):
    with pytest.raises(Exception, match="crash"):
        change(table, inject_task_failure(orders(LATE)))
    assert_rows_equal(table.read(), [EARLY, LATE])


def test_reader_has_snapshot_isolation_during_overwrite(table):
    snapshot_df = table.read()
    old_files = set().union(*get_files_by_partition(table).values())
    table.overwrite(snapshot_df.where("order_id = 2"))
    assert_rows_equal(snapshot_df, [EARLY, LATE])
    assert_rows_equal(table.read(), [LATE])
    assert_rows_equal(
        table.unused_files(), [(path,) for path in old_files], "file_path"
    )


def test_concurrent_appends_preserve_all_rows(spark, table, orders):
    rows = [make_raw_order(order_id, "10:00") for order_id in range(10, 18)]

    def append_row(row: tuple) -> None:
        Table.open(spark, table.root.location).append(
            orders(row), Batch(f"writer{row[0]}", 0)
        )

    run_concurrently(spark, *(partial(append_row, row) for row in rows))
    assert_rows_equal(table.read(), [EARLY, LATE, *rows])


def test_exactly_one_concurrent_commit_to_same_path_succeeds(spark, table):
    def try_commit(target_dir: str, content: str) -> bool:
        with table.root.draft() as staging_dir:
            table.root.create(f"{staging_dir}/file", content)
            return table.root.claim(staging_dir, target_dir)

    for target_dir in map(str, range(10)):
        committed = run_concurrently(
            spark,
            *(
                partial(try_commit, target_dir, str(writer_id))
                for writer_id in range(8)
            ),
        )
        assert sum(committed) == 1
        assert table.root.read(f"{target_dir}/file") == str(committed.index(True))


def test_rewrite_preserves_concurrently_appended_rows(table, orders):
    base_snapshot = table.snapshot()
    store(table, orders(LATE))
    table.rewrite(base_snapshot, base_snapshot.read())
    assert_rows_equal(table.read(), [EARLY, LATE, LATE])


def test_second_rewrite_of_same_snapshot_conflicts(table, orders):
    base_snapshot = table.snapshot()
    table.rewrite(base_snapshot, orders(EARLY))
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(base_snapshot, orders(LATE))
    assert_rows_equal(table.read(), [EARLY])


@pytest.mark.parametrize(
    ("first", "second"),
    [(Table.rearrange, Table.rewrite), (Table.rewrite, Table.rearrange)],
)
def test_rearrange_conflicts_only_on_overlapping_files(table, first, second):
    early_snapshot, late_snapshot = (
        table.snapshot().only({row[4:]}) for row in (EARLY, LATE)
    )
    first(table, early_snapshot, early_snapshot.read())
    with pytest.raises(ConcurrentRewriteError):
        second(table, early_snapshot, early_snapshot.read())
    second(table, late_snapshot, late_snapshot.read())
    assert_rows_equal(table.read(), [EARLY, LATE])


def test_concurrent_merges_conflict_when_inserting_into_different_partitions(
    table, orders
):
    empty_snapshot = table.snapshot().only(set())
    table.rewrite(empty_snapshot, orders(make_raw_order(3, "11:00")))
    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(empty_snapshot, orders(make_raw_order(3, "12:00")))


def test_stream_reads_appended_rows_exactly_once_despite_rewrites(
    table, orders, streamed
):
    for _ in range(2):
        store(table, orders(LATE))
        table.overwrite(table.read())
        sink_df = streamed()
    assert_rows_equal(sink_df, [EARLY, LATE, LATE, LATE])


def test_stream_reads_retried_append_exactly_once(table, orders, streamed, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(Table, "_publish", crash)
        store(table, orders(LATE))
    streamed()
    store(table, orders(LATE))
    assert_rows_equal(streamed(), [EARLY, LATE, LATE])
    assert_rows_equal(table.read(), [EARLY, LATE, LATE])


def test_create_rejects_storage_without_atomic_rename(spark):
    with pytest.raises(ValueError, match="renames folders in many steps"):
        Table.create(spark, "s3a://bucket/table", MEMBER_SCHEMA)


def test_added_column_is_null_in_existing_rows_and_survives_stale_writers(
    spark, lake, table, orders
):
    stale_table = Table.open(spark, table.root.location)
    files_before = get_files_by_partition(table)
    for _ in range(2):
        table.add_column("channel", StringType())
    assert get_files_by_partition(table) == files_before
    store(table, orders(LATE).withColumn("channel", lit("web")))
    store(stale_table, orders(EARLY))
    with pytest.raises(ConcurrentRewriteError):
        stale_table.overwrite(stale_table.read())
    with pytest.raises(ValueError, match="has channel:string"):
        table.add_column("channel", LongType())
    result_df = Lake(spark, lake.root).raw_orders.read()
    assert_rows_equal(
        result_df, [(1, None), (1, None), (2, None), (2, "web")], "order_id", "channel"
    )


@pytest.mark.parametrize("hour", [None, ""])
def test_write_rejects_null_or_empty_partition_values(table, orders, hour):
    with pytest.raises(ValueError, match="null or empty"):
        store(table, orders(LATE, (*LATE[:-1], hour)))
    assert_rows_equal(table.read(), [EARLY, LATE])


def test_derived_table_can_be_overwritten_from_its_own_files(spark, lake):
    saved_df = lake.save("numbers", spark.range(3))
    Table.open(spark, f"{lake.root}/numbers").overwrite(saved_df)
    assert_rows_equal(
        Table.open(spark, f"{lake.root}/numbers").read(), [(0,), (1,), (2,)]
    )


def test_partition_values_support_special_characters(spark, lake):
    owners = ["Rope & Twine", "a/b=c", "100% wool", "x:y", "*", "[1]", "商店"]
    table = lake.table(TableSpec("by_owner", MEMBER_SCHEMA, ("order_owner",)))
    store(
        table,
        make_df(spark, MEMBER_SCHEMA, [(owner, "Jade", None) for owner in owners]),
    )
    assert set(table.snapshot().partitions()) == {(owner,) for owner in owners}
    assert_rows_equal(table.read(), [(owner,) for owner in owners], "order_owner")
    batch_sizes = []
    checkpoint = lake.checkpoint("owners")
    drain(
        table.stream(checkpoint),
        checkpoint,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [len(owners)]
