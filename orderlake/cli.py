"""Run the jobs of a streaming order lakehouse."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from orderlake.functions.clock import HOUR
from orderlake.operators.compaction import (
    MIB,
    TARGET_FILE_BYTES,
    compact_to_count,
    compact_to_size,
)
from orderlake.operators.corrections import delete_owners, restate_day
from orderlake.operators.dedup import replay_orders
from orderlake.operators.interval_join import get_latest_matched_orders
from orderlake.operators.messages import EPOCH_UNITS
from orderlake.operators.replace import (
    backfill_pairs,
    overwrite_partitions,
    replace_where,
)
from orderlake.plans.registry import PLANS
from orderlake.reports.matching import reconcile_join_output
from orderlake.session import build_session
from orderlake.sources.lake import Lake
from orderlake.sources.manifests import (
    enable_manifest_auto_update,
    build_symlink_partition_ddl,
    build_symlink_table_ddl,
    write_manifests,
)
from orderlake.sources.table import Table
from orderlake.sources.topics import ArchivedTopic, KafkaTopic, Topic
from orderlake.streaming import refresh as refresh_job
from orderlake.streaming.ingest import Pace, ingest_topics
from orderlake.streaming.join import JoinRules, join_raw_tables
from orderlake.streaming.lakehouse import LIVE_PACE, drain_lakehouse, run_lakehouse
from orderlake.streaming.upsert import upsert_curated


def create(spark: SparkSession, args: Namespace) -> None:
    """Create any missing lake tables as empty tables."""
    for table in Lake(spark, args.root).stages():
        print(table.root.location)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the order and member topics to the raw tables."""
    trigger_config = Pace(args.max_messages, args.every, args.wall_clock)
    ingest_topics(spark, args.root, *_build_topics(args), trigger_config)


def join(spark: SparkSession, args: Namespace) -> None:
    """Join new orders with membership events and append the matches to the curated table."""
    join_raw_tables(spark, args.root, _rules(args), args.every)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the new curated rows into the processed table."""
    upsert_curated(spark, args.root)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Upsert, then update the manifests and the catalog. Schedule this every hour."""
    refresh_job.refresh(spark, args.root, args.database, args.warehouse)


def drain(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, join and upsert on all new messages, then exit."""
    drain_lakehouse(spark, args.root, *_build_topics(args), _rules(args))


def live(spark: SparkSession, args: Namespace) -> None:
    """Ingest and join continuously. Defaults to 1,000 messages per minute and an hourly refresh."""
    max_messages = args.max_messages or LIVE_PACE.max_messages
    interval = args.every or LIVE_PACE.every
    run_lakehouse(
        spark,
        args.root,
        *_build_topics(args),
        args.database,
        warehouse=args.warehouse,
        pace=Pace(max_messages, interval, wall_clock=True),
        rules=_rules(args),
        refresh_every=args.refresh_every,
        until_caught_up=args.until_caught_up,
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic archive into files that fit the per-batch message limit."""
    messages_per_file = args.max_messages or LIVE_PACE.max_messages
    ArchivedTopic(args.archive).split(spark, args.copy, messages_per_file)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the topic after a lost checkpoint, appending orders missing from the raw table."""
    appended_df = replay_orders(
        _build_topic(args, args.orders), Lake(spark, args.root).raw_orders
    )
    print(f"appended {appended_df.count()} orders")


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List hours where the curated table has missing matches (e.g. late data) or incorrect ones."""
    lake = Lake(spark, args.root)
    orders_df = lake.raw_orders.read(args.where)
    curated_df = lake.curated.read(args.where)
    hourly_df = reconcile_join_output(orders_df, lake.raw_members.read(), curated_df)
    _write_or_show(hourly_df.where("missing_pairs > 0 OR surplus_pairs > 0"), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute curated partitions from the raw tables. Run rebuild afterwards."""
    lake = Lake(spark, args.root)
    backfill_pairs(
        lake.curated, lake.raw_orders.read(args.where), lake.raw_members.read()
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the processed table from the raw tables and overwrite it."""
    lake = Lake(spark, args.root)
    lake.processed.overwrite(
        get_latest_matched_orders(lake.raw_orders.read(), lake.raw_members.read())
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Safe to run while streams are active."""
    if args.max_files is None:
        _write_or_show(
            compact_to_size(spark, args.table, args.target_mib * MIB, args.where), args
        )
    else:
        _write_or_show(
            compact_to_count(spark, args.table, args.max_files, args.where), args
        )


def replace(spark: SparkSession, args: Namespace) -> None:
    """Overwrite partitions with the input rows: those matching --where, or those in the input."""
    table = Table.open(spark, args.table)
    replacement_df = spark.read.schema(table.schema).parquet(args.delivery)
    if args.where is None:
        overwrite_partitions(table, replacement_df)
    else:
        replace_where(table, args.where, replacement_df)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Replace one ingest day of the raw orders, and correct the curated and processed tables."""
    replacement_df = spark.read.schema(
        Lake(spark, args.root).raw_orders.schema
    ).parquet(args.delivery)
    restate_day(spark, args.root, args.day, replacement_df)


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the given owners' rows from the raw, curated and processed tables."""
    delete_owners(spark, args.root, args.owner)


def widen(spark: SparkSession, args: Namespace) -> None:
    """Add a column to a table. Order ingestion populates it from messages after a restart."""
    Table.open(spark, args.table).add_column(args.column, DataType.fromDDL(args.type))


def manifests(spark: SparkSession, args: Namespace) -> None:
    """Write a table's manifests and print the DDL that external engines need to read them."""
    table = Table.open(spark, args.table)
    write_manifests(table)
    if args.keep_current:
        enable_manifest_auto_update(table)
    print(build_symlink_table_ddl(table, args.name, args.hide), end=";\n")
    for statement in build_symlink_partition_ddl(table, args.name):
        print(statement, end=";\n")


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table's rows."""
    _write_or_show(Table.open(spark, args.table).read(args.where), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List files in a table's directory that neither the table nor external readers reference."""
    _write_or_show(Table.open(spark, args.table).unused_files(), args)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job or report on a directory of Parquet exports."""
    _write_or_show(PLANS[args.plan](spark, args.exports), args)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _owner_lanes(text: str) -> tuple[str, int]:
    owner, _, num_tasks = text.rpartition("=")
    return owner, int(num_tasks)


_ARGUMENTS = {
    "root": dict(help="the folder that holds the lake's tables and checkpoints"),
    "table": dict(help="a table's folder, such as ROOT/raw/order"),
    "orders": dict(help="the order topic; without --servers, a Parquet archive of it"),
    "members": dict(
        help="the member topic; without --servers, a Parquet archive of it"
    ),
    "delivery": dict(help="Parquet files with the new rows"),
    "archive": dict(help="a Parquet archive of a topic"),
    "copy": dict(help="a new folder for the copy"),
    "day": dict(type=date.fromisoformat, help="the ingest day, as YYYY-MM-DD"),
    "owner": dict(nargs="+", help="an owner's name, in any case"),
    "column": dict(help="the new column's name"),
    "type": dict(choices=("string", "int", "bigint"), help="the new column's type"),
    "plan": dict(choices=PLANS, metavar="plan", help="one of: %(choices)s"),
    "exports": dict(help="a folder with one NAME.parquet per table or topic"),
    "--servers": dict(help="Kafka's bootstrap servers"),
    "--kafka-option": dict(
        type=_setting,
        action="append",
        default=[],
        help="KEY=VALUE for the Kafka connector",
    ),
    "--epoch-unit": dict(
        choices=EPOCH_UNITS, default="millis", help="what timestamps count"
    ),
    "--max-messages": dict(type=int, help="the most messages of a topic in one batch"),
    "--every": dict(
        type=_seconds, help="run without end, one batch in so many seconds"
    ),
    "--wall-clock": dict(
        action="store_true", help="partition by batch time, not broker time"
    ),
    "--hot-owner": dict(
        type=_owner_lanes,
        action="append",
        help="OWNER=TASKS; measured at the first start if unset",
    ),
    "--database": dict(
        default="orderlake", help="the catalog database of the external table"
    ),
    "--warehouse": dict(
        help="a second database, whose external table lacks the membership"
    ),
    "--refresh-every": dict(
        type=_seconds, default=HOUR, help="the seconds between refreshes"
    ),
    "--until-caught-up": dict(
        action="store_true", help="stop once the topics have nothing new"
    ),
    "--where": dict(help="an SQL condition on the partition columns"),
    "--target-mib": dict(
        type=int, default=TARGET_FILE_BYTES // MIB, help="the file size to reach"
    ),
    "--max-files": dict(
        type=int, help="go by this many files per partition instead of by size"
    ),
    "--name": dict(default="processed", help="the table's name in the outside engine"),
    "--hide": dict(
        action="append", default=[], help="a column that the engine should not see"
    ),
    "--keep-current": dict(
        action="store_true", help="let every later change update the manifests"
    ),
    "--rows": dict(type=int, default=20, help="how many rows to print"),
    "--output": dict(help="a new folder for all rows, as Parquet, instead of printing"),
}
_SOURCE_ARGS = ("--servers", "--kafka-option", "--epoch-unit")
_TOPIC_ARGS = ("root", "orders", "members", *_SOURCE_ARGS)
_TRIGGER_ARGS = ("--max-messages", "--every")
_CATALOG_ARGS = ("--database", "--warehouse")
_OUTPUT_ARGS = ("--rows", "--output")
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    create: ("root",),
    ingest: (*_TOPIC_ARGS, *_TRIGGER_ARGS, "--wall-clock"),
    join: ("root", "--every", "--hot-owner"),
    upsert: ("root",),
    refresh: ("root", *_CATALOG_ARGS),
    drain: (*_TOPIC_ARGS, "--hot-owner"),
    live: (
        *_TOPIC_ARGS,
        *_TRIGGER_ARGS,
        "--hot-owner",
        *_CATALOG_ARGS,
        "--refresh-every",
        "--until-caught-up",
    ),
    split: ("archive", "copy", "--max-messages"),
    replay: ("root", "orders", *_SOURCE_ARGS),
    reconcile: ("root", "--where", *_OUTPUT_ARGS),
    backfill: ("root", "--where"),
    rebuild: ("root",),
    compact: ("table", "--where", "--target-mib", "--max-files", *_OUTPUT_ARGS),
    replace: ("table", "delivery", "--where"),
    restate: ("root", "day", "delivery"),
    delete: ("root", "owner"),
    widen: ("table", "column", "type"),
    manifests: ("table", "--name", "--hide", "--keep-current"),
    show: ("table", "--where", *_OUTPUT_ARGS),
    unused: ("table", *_OUTPUT_ARGS),
    plan: ("plan", "exports", *_OUTPUT_ARGS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for job, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"orderlake {args.job.__name__}"
    )
    args.job(spark, args)


def _build_topic(args: Namespace, name: str) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, name, dict(args.kafka_option), args.epoch_unit)
    return ArchivedTopic(name, epoch_unit=args.epoch_unit)


def _build_topics(args: Namespace) -> tuple[Topic, Topic]:
    return _build_topic(args, args.orders), _build_topic(args, args.members)


def _rules(args: Namespace) -> JoinRules:
    return JoinRules(hot_owners=dict(args.hot_owner) if args.hot_owner else None)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
