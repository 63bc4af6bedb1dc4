"""Plans that publish the processed table to external readers through manifests and the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlake.operators.compaction import compact_to_size
from orderlake.operators.merge import upsert_orders
from orderlake.plans.staging import (
    get_database_name,
    union_with_label,
    aggregate_by_ingest_hour,
    store,
    create_workspace,
)
from orderlake.reports import inventory
from orderlake.schemas import INGEST_COLUMNS, INGEST_HOUR_SCHEMA, RAW_ORDER_SCHEMA
from orderlake.sources import manifests
from orderlake.sources.catalog import ExternalTable
from orderlake.sources.exports import ExportReader
from orderlake.sources.lake import Lake
from orderlake.sources.parquet import write_partitioned
from orderlake.sources.partitions import (
    Partition,
    create_partition_df,
    parse_partition_path,
    format_partition_path,
)
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Table

FIRST_LOAD_HOUR = ("22", "03", "15", "05")
STORED_ROWS_VIEW = "processed_as_stored"
LISTED_ROWS_VIEW = "processed_through_manifests"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the processed table by path and run a full table scan in SQL."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    Table.open(spark, lake.processed.root.location).read().createOrReplaceTempView(
        STORED_ROWS_VIEW
    )
    return spark.sql(f"SELECT * FROM {STORED_ROWS_VIEW}")


def generate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table's manifests and return file, row and value totals for each."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    manifests.write_manifests(lake.processed)
    file_totals = (
        manifests.read_listed_files(lake.processed)
        .groupBy(manifests.source_file_column().alias("file_path"))
        .agg(count("*").alias("rows"), F.sum("order_value").alias("value"))
    )
    return (
        manifests.read_manifests(lake.processed)
        .join(file_totals, "file_path", "left")
        .groupBy("partition_path")
        .agg(
            count("*").alias("file_count"),
            F.sum("rows").alias("row_count"),
            F.sum("value").alias("value_sum"),
        )
    )


def read_through_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and count all rows through the manifests while superseded files remain in storage."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.processed, exports["processed_orders"])
    lake.processed.overwrite(lake.processed.read())
    manifests.write_manifests(lake.processed)
    manifests.read_listed_files(lake.processed).createOrReplaceTempView(
        LISTED_ROWS_VIEW
    )
    return spark.sql(
        f"SELECT *, (SELECT count(*) FROM {LISTED_ROWS_VIEW}) AS table_rows FROM {LISTED_ROWS_VIEW}"
    )


def manifests_follow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals read via manifests after each of load, merge, compact and overwrite."""
    exports, lake = create_workspace(spark, data_dir)
    table = lake.processed
    manifests.enable_manifest_auto_update(table)
    operations = {
        "load": lambda: store(table, exports["processed_orders"]),
        "merge": lambda: upsert_orders(table, exports["curated_orders"]),
        "compact": lambda: compact_to_size(spark, table.root.location),
        "overwrite": lambda: table.overwrite(exports["processed_orders"]),
    }
    rows_by_stage = {}
    for stage, operation in operations.items():
        operation()
        rows_by_stage[stage] = manifests.read_listed_files(table)
    last_ts = F.max("event_ts").alias("last_ts")
    return aggregate_by_ingest_hour(
        union_with_label("stage", rows_by_stage), last_ts, within=("stage",)
    )


def external_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all partitions of the external table, then select order IDs and values."""
    external_table = _create_external_table(*create_workspace(spark, data_dir))
    external_table.repair()
    return spark.sql(f"SELECT order_id, order_value FROM {external_table.name}")


def add_partition_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one hourly partition twice to check idempotency, then read the external table."""
    exports, lake = create_workspace(spark, data_dir)
    external_table = _create_external_table(exports, lake)
    partition_locations = {FIRST_LOAD_HOUR: _get_hour_path(lake, FIRST_LOAD_HOUR)}
    external_table.add_partitions(partition_locations)
    external_table.add_partitions(partition_locations)
    return spark.sql(f"SELECT * FROM {external_table.name}")


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register partitions missing from the catalog and return row counts for all partitions."""
    exports, lake = create_workspace(spark, data_dir)
    external_table = _create_external_table(exports, lake)
    folders = exports["catalog_partitions"].select("folder")
    catalog_rows = folders.where(
        col("folder").rlike(inventory.PROCESSED_PARTITION_PATTERN)
    ).collect()
    catalog_partitions = [
        parse_partition_path(row.folder, len(INGEST_COLUMNS)) for row in catalog_rows
    ]
    external_table.add_partitions(
        {partition: _get_hour_path(lake, partition) for partition in catalog_partitions}
    )

    added_partitions = create_partition_df(
        spark, INGEST_HOUR_SCHEMA, external_table.repair()
    )
    partition_columns_sql = ", ".join(INGEST_COLUMNS)
    counts = spark.sql(
        f"SELECT {partition_columns_sql}, count(*) AS row_count FROM {external_table.name} GROUP BY {partition_columns_sql}"
    )
    flagged_partitions = added_partitions.withColumn("newly_added", lit(True))
    return counts.join(flagged_partitions, list(INGEST_COLUMNS), "left").fillna(
        False, ["newly_added"]
    )


def refresh_stale_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the storage inventory to regenerate only missing or stale manifests."""
    exports, lake = create_workspace(spark, data_dir)
    outdated = inventory.find_outdated_manifests(
        exports["lake_files"], exports["catalog_partitions"]
    )
    entries = materialize(outdated, "manifest-lines")
    manifests.write_file_lists(entries, f"{lake.root}/{manifests.MANIFEST_DIR}")
    return entries


def partition_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with the storage inventory and list the partitions to add or drop."""
    exports = ExportReader(spark, data_dir)
    return inventory.detect_catalog_drift(
        exports["lake_files"], exports["catalog_partitions"]
    )


def _create_external_table(exports: ExportReader, lake: Lake) -> ExternalTable:
    """Write processed orders as hourly Parquet partitions; declare a table without ``membership``."""
    write_partitioned(
        exports["processed_orders"], f"{lake.root}/processed", INGEST_COLUMNS
    )
    external_table = ExternalTable(
        lake.spark, get_database_name(lake), "processed", INGEST_COLUMNS
    )
    external_table.declare(
        f"{lake.root}/processed", RAW_ORDER_SCHEMA, f"{lake.root}/warehouse"
    )
    return external_table


def _get_hour_path(lake: Lake, partition: Partition) -> str:
    return f"{lake.root}/processed/{format_partition_path(INGEST_COLUMNS, partition)}"
