"""Plans that merge curated rows into the processed table, or audit that merge."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.interval_join import get_latest_matched_orders
from orderlake.operators.latest import get_latest_per_order
from orderlake.operators.merge import upsert_orders
from orderlake.plans.staging import (
    iter_commit_day_filters,
    load,
    store,
    create_workspace,
)
from orderlake.reports import merges
from orderlake.schemas import ENRICHED_ORDER_SCHEMA, INGEST_COLUMNS, RAW_ORDER_COLUMNS
from orderlake.sources.exports import ExportReader
from orderlake.sources.lake import Lake
from orderlake.sources.table import TableSpec
from orderlake.streaming.runner import await_queries
from orderlake.streaming.upsert import start_newest_wins, upsert_curated


def upsert_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all available curated rows in one streaming run and return the processed table."""
    exports, lake = create_workspace(spark, data_dir)
    load(
        {
            lake.processed: exports["processed_orders"],
            lake.curated: exports["curated_orders"],
        }
    )
    upsert_curated(spark, lake.root)
    return lake.processed.read()


def upsert_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert curated rows one commit day at a time, with last-write-wins semantics across runs."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    curated = exports["curated_orders"]
    for day_filter in iter_commit_day_filters(curated):
        store(lake.curated, curated.where(day_filter))
        upsert_curated(spark, lake.root)
    return lake.processed.read()


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert curated micro-batches, keeping the latest row per order by event time."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    null_key_table = lake.table(
        TableSpec("keyless_orders", ENRICHED_ORDER_SCHEMA, INGEST_COLUMNS[:2])
    )
    curated = exports.stream_in_batches("curated_orders")
    await_queries(
        start_newest_wins(
            curated, lake.processed, null_key_table, lake.checkpoint("newest_wins")
        )
    )
    return lake.processed.read()


def create_and_load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty processed table, populate it with an initial merge, and return it."""
    exports, lake = create_workspace(spark, data_dir)
    upsert_orders(lake.processed, exports["curated_orders"])
    # Table creation runs whenever a job opens the lake, so it must preserve existing rows.
    return Lake(spark, lake.root).processed.read()


def rebuild_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed table from the raw tables with an atomic overwrite."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    lake.processed.overwrite(
        get_latest_matched_orders(exports["raw_orders"], exports["raw_members"])
    )
    return lake.processed.read()


def latest_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw orders, keeping the latest revision of each."""
    return get_latest_per_order(
        ExportReader(spark, data_dir)["raw_orders"].select(*RAW_ORDER_COLUMNS)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a merge's change data feed for consumers that replicate the table."""
    exports, lake = create_workspace(spark, data_dir)
    changes = merges.build_change_feed(
        exports["processed_orders"], exports["curated_orders"]
    )
    return lake.save("processed_changes", changes)


def merge_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partitions a merge affects and how many rows move in and out of each."""
    exports = ExportReader(spark, data_dir)
    return merges.compute_partition_impact(
        exports["processed_orders"], exports["curated_orders"]
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose stored row a merge would overwrite with an older one."""
    exports = ExportReader(spark, data_dir)
    return merges.find_stale_overwrites(
        exports["processed_orders"], exports["curated_orders"]
    )


def ambiguous_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that need a tie-breaker to determine their latest row."""
    return merges.find_ambiguous_orders(ExportReader(spark, data_dir)["curated_orders"])
