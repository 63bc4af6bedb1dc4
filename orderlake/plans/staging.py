"""Shared plan helpers for creating a lake, loading exports and aggregating by partition."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros

from orderlake.functions.clock import DAY, MILLISECOND, to_micros, period_index
from orderlake.schemas import INGEST_COLUMNS
from orderlake.session import run_concurrently
from orderlake.sources.exports import ExportReader
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.table import Table
from orderlake.streaming.join import JoinRules

RAW_TABLES = ("raw_orders", "raw_members")


def create_workspace(spark: SparkSession, data_dir: str) -> tuple[ExportReader, Lake]:
    """Return a reader for the exports in ``data_dir`` and a new, empty lake in shared storage."""
    return ExportReader(spark, data_dir), Lake(spark, new_scratch_path(spark, "lake"))


def store(table: Table, rows: DataFrame) -> None:
    """Append ``rows`` as the table's next batch. Not safe for concurrent calls on the same table."""
    table.append(rows, table.snapshot().next_batch("delivery"))


def load(rows_by_table: Mapping[Table, DataFrame]) -> None:
    """Append rows to several tables concurrently using :func:`store`."""
    spark = next(iter(rows_by_table)).spark
    run_concurrently(
        spark, *(partial(store, table, rows) for table, rows in rows_by_table.items())
    )


def get_database_name(lake: Lake) -> str:
    """Return a catalog database name unique to this lake."""
    return lake.root.rpartition("/")[2].replace("-", "_")


def build_raw_join_rules(exports: ExportReader) -> JoinRules:
    """Build default join rules for raw exports, which, unlike messages, may have pre-1970 times."""
    event_times = reduce(
        DataFrame.union, (exports[name].select("event_ts") for name in RAW_TABLES)
    )
    pre_epoch_times = event_times.where(col("event_ts") < timestamp_micros(lit(0)))
    min_epoch_ms = (
        pre_epoch_times.agg(F.min(period_index("event_ts", MILLISECOND))).first()[0]
        or 0
    )
    return JoinRules(head_start=(1 - min_epoch_ms) * MILLISECOND)


def iter_commit_day_filters(*dfs: DataFrame) -> Iterator[Column]:
    """Yield a filter for each distinct UTC day of ``commit_ts`` across ``dfs``, oldest first."""
    day_index_dfs = [df.select(period_index("commit_ts", DAY)) for df in dfs]
    for (day,) in sorted(reduce(DataFrame.union, day_index_dfs).distinct().collect()):
        start, end = (timestamp_micros(lit(n * to_micros(DAY))) for n in (day, day + 1))
        yield (col("commit_ts") >= start) & (col("commit_ts") < end)


def union_with_label(column: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``parts`` by name, prepending each part's key as ``column``. Missing columns are null."""
    labeled_dfs = [
        df.select(lit(label).alias(column), "*") for label, df in parts.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


def aggregate_by_ingest_hour(
    orders: DataFrame, *extra_aggs: Column, within: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``row_count``, ``value_sum`` and ``extra_aggs`` by ``within`` and ingest hour."""
    return orders.groupBy(*within, *INGEST_COLUMNS).agg(
        count("*").alias("row_count"),
        F.sum("order_value").alias("value_sum"),
        *extra_aggs
    )
