"""End-to-end tests of common CLI workflows."""

from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake.cli import main
from orderlake.plans.registry import PLANS
from orderlake.schemas import RAW_ORDER_SCHEMA
from orderlake.session import override_conf
from orderlake.sources.manifests import read_listed_files
from tests.support import (
    assert_rows_equal,
    utc_time,
    append_parquet_file,
    get_files_by_partition,
    make_member_message,
    make_raw_order,
    make_order_message,
    append_messages,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_cli


@pytest.fixture
def topics(tmp_path):
    orders = tmp_path / "orders"
    members = tmp_path / "members"
    append_messages(orders, make_order_message(1, "20:10", value=4711), arrival="20:11")
    append_messages(
        members, make_member_message("20:00"), make_member_message("05:00", "Opal")
    )
    return orders, members


def test_runs_pipeline_stages_individually(spark, lake, topics, run):
    assert len(run("create", lake.root).splitlines()) == 4
    run("ingest", lake.root, *topics, "--max-messages", 1000)
    run("join", lake.root, "--hot-owner", "a=b=4", "--hot-owner", "ann=2")
    run("upsert", lake.root)
    assert "4711" in run(
        "show", f"{lake.root}/processed", "--where", "ingest_hour = '20'"
    )
    assert "membership" not in run(
        "manifests", f"{lake.root}/processed", "--hide", "membership"
    )
    run("refresh", lake.root, "--database", "by_hand")
    assert_rows_equal(
        spark.table("by_hand.processed"), [(1, "Jade")], "order_id", "membership"
    )


def test_ingest_from_kafka(lake, run, tmp_path, monkeypatch):
    kafka_schema = StructType.fromDDL(
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    payload = b'{"order_id": 1, "order_owner": "ann", "timestamp": 60}'
    append_parquet_file(
        tmp_path / "broker", kafka_schema, [(None, payload, 0, 0, utc_time("10:00"))]
    )
    subscriptions = {}

    def fake_kafka_load(reader, **options):
        subscriptions[options["subscribe"]] = (
            options["format"],
            options["kafka.client.id"],
        )
        return reader.schema(kafka_schema).parquet(str(tmp_path / "broker"))

    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    kafka_args = "--servers", "broker:9092", "--kafka-option", "kafka.client.id=a=b"
    run(
        "ingest", lake.root, "orders", "members", *kafka_args, "--epoch-unit", "seconds"
    )
    assert subscriptions == dict.fromkeys(["orders", "members"], ("kafka", "a=b"))
    for table in (lake.raw_orders, lake.raw_members):
        assert_rows_equal(
            table.read(),
            [("ann", utc_time("1970-01-01 00:01"))],
            "order_owner",
            "event_ts",
        )


def test_live_run_stops_when_caught_up(spark, lake, topics, run):
    run(
        "live",
        lake.root,
        *topics,
        "--every",
        0.2,
        "--database",
        "live",
        "--until-caught-up",
    )
    assert_rows_equal(
        spark.table("live.processed"), [(1, "Jade")], "order_id", "membership"
    )


def test_backfill_recovers_late_order(lake, topics, run):
    run("drain", lake.root, *topics)
    append_messages(topics[0], make_order_message(2, "05:30"), arrival="21:00")
    run("drain", lake.root, *topics)
    assert_rows_equal(lake.processed.read(), [(1,)], "order_id")

    assert "|21 " in run("reconcile", lake.root)
    run("backfill", lake.root, "--where", "ingest_hour = '21'")
    assert "|21 " not in run("reconcile", lake.root)
    run("rebuild", lake.root)
    assert_rows_equal(
        lake.processed.read(), [(1, "Jade"), (2, "Opal")], "order_id", "membership"
    )


def test_raw_table_maintenance_commands(spark, lake, topics, run, tmp_path):
    raw_path = f"{lake.root}/raw/order"
    assert run("replay", lake.root, topics[0]) == "appended 1 orders\n"
    append_messages(topics[0], make_order_message(2, "20:15"), arrival="20:16")
    assert run("replay", lake.root, topics[0]) == "appended 1 orders\n"

    run("compact", raw_path, "--max-files", 10)
    run("compact", raw_path, "--target-mib", 256)
    assert [
        len(files) for files in get_files_by_partition(lake.raw_orders).values()
    ] == [1]
    run("unused", raw_path, "--output", tmp_path / "unused")
    assert spark.read.parquet(str(tmp_path / "unused")).count() == 2

    append_parquet_file(
        tmp_path / "corrected", RAW_ORDER_SCHEMA, [make_raw_order(3, "19:00")]
    )
    run("replace", raw_path, tmp_path / "corrected")
    assert_rows_equal(lake.raw_orders.read(), [(1,), (2,), (3,)], "order_id")
    run("replace", raw_path, tmp_path / "corrected", "--where", "ingest_day = '03'")
    assert_rows_equal(lake.raw_orders.read(), [(3,)], "order_id")


def test_data_correction_commands(lake, topics, run, tmp_path):
    run("split", topics[1], tmp_path / "single", "--max-messages", 1)
    run("drain", lake.root, topics[0], tmp_path / "single")
    run("manifests", f"{lake.root}/processed", "--keep-current")
    run("widen", f"{lake.root}/raw/order", "channel", "string")
    append_parquet_file(
        tmp_path / "corrected", RAW_ORDER_SCHEMA, [make_raw_order(3, "20:30")]
    )
    run("restate", lake.root, "2023-01-03", tmp_path / "corrected")
    assert_rows_equal(read_listed_files(lake.processed), [(3,)], "order_id")
    run("delete", lake.root, "ANN")
    assert read_listed_files(lake.processed).isEmpty()


def test_runs_plan_by_name(data_dir, run):
    assert "owner_rank" in run(
        "plan", "top_owners_per_tier", data_dir / "sf0.001", "--rows", 1
    )
    with pytest.raises(SystemExit):
        run("plan", "no_such_plan", data_dir)


def test_docs_list_every_plan_summary():
    docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    for name, plan in PLANS.items():
        assert f"| `{name}` | {plan.__doc__.splitlines()[0]} |" in docs
