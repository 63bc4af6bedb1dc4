"""Plans that compact, overwrite or repartition tables, or report where maintenance is needed."""

from datetime import UTC, date, datetime
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from orderlake.operators import replace
from orderlake.operators.compaction import compact_to_count, compact_to_size
from orderlake.operators.corrections import delete_owners, restate_day
from orderlake.operators.interval_join import matching_pairs, get_latest_matched_orders
from orderlake.plans.staging import (
    iter_commit_day_filters,
    union_with_label,
    load,
    aggregate_by_ingest_hour,
    store,
    create_workspace,
)
from orderlake.reports import inventory
from orderlake.reports.merges import classify_order_changes
from orderlake.schemas import INGEST_COLUMNS, RAW_ORDER_SCHEMA
from orderlake.session import override_conf
from orderlake.sources.exports import ExportReader
from orderlake.sources.table import Table, TableSpec
from orderlake.streaming.ingest import raw_member_rows
from orderlake.streaming.runner import drain

OLD_YEAR_FILTER = "ingest_year = '22'"
RESTATED_DATE = date(2022, 12, 29)
RESTATED_DAY_FILTER = (
    f"{RESTATED_DATE:ingest_year = '%y' AND ingest_month = '%m' AND ingest_day = '%d'}"
)
CONSUMER_ADDED_AT = datetime(2023, 1, 1, tzinfo=UTC)
OWNERS_TO_DELETE = ("Quorvane Mart & Depot", "Prynurtevisk Bakery")
CANDIDATE_RETENTION_HOURS = (24, 168, 720)
_STAGE_EXPORTS = ("raw_orders", "raw_members", "curated_orders", "processed_orders")
_SMALL_FILES_PER_HOUR = 12
_SMALL_FILE_ROWS = 4_000_000


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the whole raw order table to at most ten files per partition."""
    exports, lake = create_workspace(spark, data_dir)
    raw = _write_small_files(exports["raw_orders"], lake.raw_orders)
    report = compact_to_count(spark, raw.root.location).drop("bytes_before")
    time_bounds = F.min("event_ts").alias("first_ts"), F.max("event_ts").alias(
        "last_ts"
    )
    return _join_on_ingest_hour(
        aggregate_by_ingest_hour(raw.read(), *time_bounds),
        report,
        _count_files_per_hour(raw, "files_after"),
    )


def compact_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact only the raw order partitions for ingest year 2022."""
    exports, lake = create_workspace(spark, data_dir)
    raw = _write_small_files(exports["raw_orders"], lake.raw_orders)
    files_before = _count_files_per_hour(raw, "files_before")
    compact_to_count(spark, raw.root.location, where=OLD_YEAR_FILTER)
    totals = aggregate_by_ingest_hour(raw.read()).withColumn(
        "selected", expr(OLD_YEAR_FILTER)
    )
    return _join_on_ingest_hour(
        totals, files_before, _count_files_per_hour(raw, "files_after")
    )


def compact_to_target_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the curated table into files of about 1 GiB."""
    exports, lake = create_workspace(spark, data_dir)
    curated = _write_small_files(exports["curated_orders"], lake.curated)
    report = compact_to_size(spark, curated.root.location)
    return _join_on_ingest_hour(
        aggregate_by_ingest_hour(curated.read()),
        report,
        _count_files_per_hour(curated, "files_after"),
    )


def compact_under_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table downstream one day at a time, compacting it between runs.

    Returns the downstream totals, which would be inflated if compacted rows were reprocessed.
    """
    exports, lake = create_workspace(spark, data_dir)
    raw = lake.raw_orders
    downstream = lake.table(TableSpec("copy", RAW_ORDER_SCHEMA, INGEST_COLUMNS))
    orders = exports["raw_orders"]
    checkpoint = lake.checkpoint("copy")
    for day_index, day_filter in enumerate(iter_commit_day_filters(orders)):
        if day_index == 0:
            _write_small_files(orders.where(day_filter), raw)
        else:
            compact_to_count(spark, raw.root.location)
            store(raw, orders.where(day_filter))
        drain(raw.stream(checkpoint), checkpoint, downstream.append)
    return aggregate_by_ingest_hour(downstream.read())


def stream_from_present_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start streaming a raw table after a restatement and compaction; return the sink table."""
    exports, lake = create_workspace(spark, data_dir)
    raw = lake.raw_orders
    downstream = lake.table(TableSpec("copy", RAW_ORDER_SCHEMA, INGEST_COLUMNS))
    predates_consumer = col("commit_ts") < lit(CONSUMER_ADDED_AT)
    checkpoint = lake.checkpoint("copy")
    store(raw, exports["raw_orders"].where(predates_consumer))
    replace.replace_where(
        raw, RESTATED_DAY_FILTER, exports["restated_orders"].where(RESTATED_DAY_FILTER)
    )
    compact_to_size(spark, raw.root.location)

    drain(raw.stream(checkpoint), checkpoint, downstream.append)
    store(raw, exports["raw_orders"].where(~predates_consumer))
    drain(raw.stream(checkpoint), checkpoint, downstream.append)
    return downstream.read()


def partition_filter_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one year of the raw order table using partition pruning."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.raw_orders, exports["raw_orders"])
    return lake.raw_orders.read(where=OLD_YEAR_FILTER)


def replace_where_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one ingest day of the raw table with restated orders and return the table."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.raw_orders, exports["raw_orders"])
    quarantine = lake.table(
        TableSpec("quarantine/restated", RAW_ORDER_SCHEMA, INGEST_COLUMNS[:2])
    )
    replace.replace_where(
        lake.raw_orders, RESTATED_DAY_FILTER, exports["restated_orders"], quarantine
    )
    return lake.raw_orders.read()


def propagate_restated_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a restated raw day to the processed table and classify each order's change."""
    exports, lake = create_workspace(spark, data_dir)
    orders = exports["raw_orders"]
    members = exports["raw_members"]
    derived_dfs = matching_pairs(orders, members), get_latest_matched_orders(
        orders, members
    )
    load(
        dict(
            zip(
                lake.stages(),
                (orders, raw_member_rows(members), *derived_dfs),
                strict=True,
            )
        )
    )
    before = lake.processed.read()
    restate_day(spark, lake.root, RESTATED_DATE, exports["restated_orders"])
    return classify_order_changes(before, lake.processed.read())


def delete_owner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete two owners from all four tables; return row counts per owner before and after."""
    exports, lake = create_workspace(spark, data_dir)
    tables = dict(zip(_STAGE_EXPORTS, lake.stages(), strict=True))
    rows_by_table = {table: exports[name] for name, table in tables.items()}
    load(rows_by_table | {lake.raw_members: raw_member_rows(exports["raw_members"])})

    def read_all_tables() -> DataFrame:
        return union_with_label(
            "table_name", {name: table.read() for name, table in tables.items()}
        )

    before = read_all_tables()
    delete_owners(spark, lake.root, OWNERS_TO_DELETE)
    is_after = col("when") == "after"
    combined = union_with_label("when", {"before": before, "after": read_all_tables()})
    return combined.groupBy("table_name", "order_owner").agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        F.sum(when(is_after, col("order_value"))).alias("value_sum"),
    )


def overwrite_restated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only partitions with restated orders; return hourly row counts before and after."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.raw_orders, exports["raw_orders"])
    before = lake.raw_orders.snapshot()
    replace.overwrite_partitions(lake.raw_orders, exports["restated_orders"])
    after = lake.raw_orders.snapshot()

    partition_columns = list(INGEST_COLUMNS)
    new_file_counts = (
        after.since(before)
        .files()
        .groupBy(partition_columns)
        .agg(count("*").alias("new_files"))
    )
    return (
        aggregate_by_ingest_hour(after.read())
        .join(
            before.read().groupBy(partition_columns).count(), partition_columns, "left"
        )
        .join(new_file_counts, partition_columns, "left")
        .select(
            *partition_columns,
            isnotnull("new_files").alias("overwritten"),
            coalesce("count", lit(0)).alias("rows_before"),
            col("row_count").alias("rows_after"),
            "value_sum",
        )
    )


def repartition_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition raw orders by event hour and count the rows that changed partition."""
    exports, lake = create_workspace(spark, data_dir)
    table = replace.copy_by_event_hour(
        exports["raw_orders"], f"{lake.root}/by_event_hour"
    )
    ingest_partition = array(*INGEST_COLUMNS)
    event_partition = array(*replace.EVENT_COLUMNS)
    by_event_hour = table.read().groupBy(*replace.EVENT_COLUMNS)
    return by_event_hour.agg(
        count("*").alias("row_count"),
        count_if(ingest_partition != event_partition).alias("moved_rows"),
        count_distinct(*INGEST_COLUMNS).alias("source_partitions"),
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the storage inventory to find folders that need compaction."""
    return inventory.summarize_small_files(ExportReader(spark, data_dir)["lake_files"])


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each folder's small files into groups of at most 1 GiB."""
    return inventory.plan_compaction_groups(ExportReader(spark, data_dir)["lake_files"])


def reclaimable_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes reclaimable from superseded files per table and candidate retention period."""
    files = ExportReader(spark, data_dir)["lake_files"]
    return inventory.compute_reclaimable_bytes(files, CANDIDATE_RETENTION_HOURS)


def _write_small_files(rows: DataFrame, table: Table) -> Table:
    """Append ``rows`` as small files to simulate streaming: a dozen or more in an average hour."""
    avg_rows_per_hour = (
        rows.groupBy(*INGEST_COLUMNS).count().agg(avg("count")).first()[0] or 1
    )
    max_rows_per_file = min(
        ceil(avg_rows_per_hour / _SMALL_FILES_PER_HOUR), _SMALL_FILE_ROWS
    )
    with override_conf(
        table.spark, {"spark.sql.files.maxRecordsPerFile": str(max_rows_per_file)}
    ):
        store(table, rows)
    return table


def _count_files_per_hour(table: Table, name: str) -> DataFrame:
    """Return the current file count per ingest hour in a column called ``name``."""
    return table.snapshot().files().groupBy(*INGEST_COLUMNS).agg(count("*").alias(name))


def _join_on_ingest_hour(*hourly_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, list(INGEST_COLUMNS)), hourly_dfs
    )
