"""Tests for the manifests and external tables used by query engines other than Spark."""

from pathlib import Path

import duckdb
import pytest

from orderlake.operators.merge import upsert_orders
from orderlake.plans.staging import store
from orderlake.schemas import ENRICHED_ORDER_SCHEMA, RAW_ORDER_SCHEMA
from orderlake.sources import manifests
from orderlake.sources.lake import Lake
from orderlake.sources.table import Table
from tests.support import assert_rows_equal, make_enriched_order, make_df

MORNING = make_enriched_order(1, "09:00")
NOON = make_enriched_order(2, "12:00", owner="a name wider than twenty bytes")


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "a lake+"


@pytest.fixture
def table(spark, root) -> Table:
    processed = Lake(spark, str(root)).processed
    store(processed, make_df(spark, ENRICHED_ORDER_SCHEMA, [MORNING, NOON]))
    return processed


def get_manifest_path(root: Path, hour: str) -> Path:
    return (
        root
        / f"processed/{manifests.MANIFEST_DIR}/year=23/month=01/day=03/hour={hour}/manifest"
    )


def test_external_engine_reads_only_active_rows_via_manifests(table, root):
    manifests.write_manifests(table)
    table.overwrite(table.read().where("order_id = 1"))
    manifests.write_manifests(table)

    paths = [
        line.removeprefix("file:")
        for line in get_manifest_path(root, "09").read_text().splitlines()
    ]
    assert duckdb.read_parquet(paths).select("order_id").fetchall() == [(1,)]
    assert get_manifest_path(root, "12").read_text() == ""
    assert_rows_equal(manifests.read_listed_files(table), [MORNING])


def test_incremental_write_skips_unchanged_manifests(spark, table, root):
    manifests.write_manifests(table)
    original_inode = get_manifest_path(root, "09").stat().st_ino
    store(table, make_df(spark, ENRICHED_ORDER_SCHEMA, [NOON]))
    manifests.write_manifests(table, only_changed=True)
    assert get_manifest_path(root, "09").stat().st_ino == original_inode
    assert len(get_manifest_path(root, "12").read_text().splitlines()) == 2


def test_unused_files_excludes_files_listed_in_manifests(table):
    manifests.write_manifests(table)
    table.overwrite(table.read())
    assert table.unused_files().isEmpty()
    manifests.write_manifests(table, only_changed=True)
    assert table.unused_files().count() == 2


def test_manifest_auto_update_applies_to_all_writers(spark, table, root):
    manifests.enable_manifest_auto_update(table)
    original_inode = get_manifest_path(root, "09").stat().st_ino
    reopened_table = Table.open(spark, table.root.location)
    upsert_orders(
        reopened_table,
        make_df(spark, ENRICHED_ORDER_SCHEMA, [make_enriched_order(2, "15:00")]),
    )
    assert get_manifest_path(root, "09").stat().st_ino == original_inode
    assert get_manifest_path(root, "12").read_text() == ""
    assert_rows_equal(
        manifests.read_listed_files(table), [MORNING, make_enriched_order(2, "15:00")]
    )


def test_write_manifests_recovers_from_interrupted_write(spark, table, monkeypatch):
    def write_then_fail(*_):
        write_file_lists(*_)
        raise OSError("crash")

    manifests.write_manifests(table)
    original_df = table.read()
    write_file_lists = manifests.write_file_lists
    store(
        table, make_df(spark, ENRICHED_ORDER_SCHEMA, [make_enriched_order(3, "15:00")])
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(manifests, "write_file_lists", write_then_fail)
        manifests.write_manifests(table, only_changed=True)
    table.overwrite(original_df)
    manifests.write_manifests(table, only_changed=True)
    assert_rows_equal(manifests.read_listed_files(table), [MORNING, NOON])


def test_writes_empty_manifest_for_directory_without_files(spark, tmp_path):
    entries = [("a/x=1:2", "two"), ("a/x=1:2", "one"), ("a/b", None)]
    entries_df = make_df(spark, "folder string, file_path string", entries)
    manifests.write_file_lists(entries_df, str(tmp_path))
    contents_by_path = {
        path: path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert contents_by_path == {
        tmp_path / "a/x=1:2/manifest": "one\ntwo\n",
        tmp_path / "a/b/manifest": "",
    }


def test_write_file_lists_rejects_path_traversal(spark, tmp_path):
    entries_df = make_df(
        spark, "folder string, file_path string", [("../elsewhere", "file")]
    )
    with pytest.raises(ValueError, match="outside"):
        manifests.write_file_lists(entries_df, str(tmp_path / "lists"))
    assert not (tmp_path / "elsewhere").exists()


def test_external_table_ddl_points_to_manifests(table):
    ddl = manifests.build_symlink_table_ddl(
        table, "shop.orders", hidden=["membership"]
    ).splitlines()
    assert ddl[:2] == [
        "CREATE EXTERNAL TABLE IF NOT EXISTS shop.orders"
        " (`order_id` bigint, `order_owner` string, `order_value` int, `event_ts` timestamp)",
        "PARTITIONED BY (`year` string, `month` string, `day` string, `hour` string)",
    ]
    assert ddl[-1] == f"LOCATION '{table.root.location}/_symlink_format_manifest'"


def test_partition_ddl_points_to_manifest_directory(table, root):
    morning_ddl, _ = manifests.build_symlink_partition_ddl(table, "shop.orders")
    assert morning_ddl == (
        "ALTER TABLE shop.orders ADD IF NOT EXISTS"
        " PARTITION (`year`='23', `month`='01', `day`='03', `hour`='09')"
        f" LOCATION 'file:{get_manifest_path(root, '09').parent}'"
    )
