"""Table maintenance reports computed from a storage inventory, without listing storage.

An inventory has ``file_path``, ``size_bytes``, ``added_ts`` and ``removed_ts`` per file. A
catalog listing has ``folder`` and ``manifest_ts`` per partition of the processed table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
    unix_micros,
    when,
)

from orderlake.functions.clock import HOUR, to_micros
from orderlake.functions.numbers import ceil_div, floor_div, sum_or_zero
from orderlake.operators.compaction import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from orderlake.operators.packing import pack_files
from orderlake.operators.skew import lookup_join
from orderlake.sources.scratch import materialize

PROCESSED_PARTITION_PATTERN = (
    r"\Aprocessed/year=(\d\d)/month=(\d\d)/day=(\d\d)/hour=(\d\d)\z"
)


def get_data_files(inventory: DataFrame) -> DataFrame:
    """Return Parquet files outside hidden paths, adding their ``folder`` and a ``live`` flag."""
    path = col("file_path")
    prefixed_path = concat(lit("/"), "file_path")
    is_hidden = prefixed_path.contains("/_") | prefixed_path.contains("/.")
    folder = left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
    data_files = inventory.where(path.endswith(".parquet") & ~is_hidden)
    return data_files.withColumns({"folder": folder, "live": isnull("removed_ts")})


def summarize_small_files(inventory: DataFrame) -> DataFrame:
    """Summarize live and superseded files per folder and flag folders that need compaction."""
    is_live = col("live")
    live_files = col("live_files")
    by_folder = get_data_files(inventory).groupBy("folder")
    folder_stats = by_folder.agg(
        count_if(is_live).alias("live_files"),
        sum_or_zero("size_bytes", is_live).alias("live_bytes"),
        count_if(is_live & (col("size_bytes") < SMALL_FILE_BYTES)).alias("small_files"),
        sum_or_zero("size_bytes", ~is_live).alias("dead_bytes"),
    )
    target_files = greatest(
        ceil_div(col("live_bytes"), TARGET_FILE_BYTES), least(live_files, lit(1))
    )
    needs_compaction = (col("small_files") >= 2) & (live_files > target_files)
    return folder_stats.withColumns(
        {"target_files": target_files, "needs_compaction": needs_compaction}
    )


def plan_compaction_groups(inventory: DataFrame) -> DataFrame:
    """Bin-pack small live files into compaction groups, skipping folders with fewer than two."""
    small_files = (
        get_data_files(inventory)
        .where(col("live") & (col("size_bytes") < SMALL_FILE_BYTES))
        .select("file_path", "folder", "size_bytes")
    )
    eligible_folders = small_files.groupBy("folder").count().where(col("count") >= 2)
    candidates = lookup_join(small_files, eligible_folders, ["folder"], "left_semi")
    return pack_files(materialize(candidates, "compaction-candidates"))


def compute_reclaimable_bytes(
    inventory: DataFrame, retention_hours: Sequence[int]
) -> DataFrame:
    """Return the count and total size of expired data files per table and retention period.

    A file expires once it has been superseded for at least the retention period, as of the
    inventory's latest change. A table is identified by the path above its partition folders.
    """
    as_of_ts = inventory.agg(F.max(greatest("added_ts", "removed_ts"))).scalar()
    age_hours = floor_div(
        unix_micros(as_of_ts) - unix_micros("removed_ts"), to_micros(HOUR)
    )
    table_path = regexp_replace("folder", r"(?s)(\A|/)[^/]*=.*", "")
    stats_by_age = (
        get_data_files(inventory)
        .groupBy(table_path.alias("table_path"), age_hours.alias("age"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    is_expired = col("age") >= col("retention_hours")
    return (
        stats_by_age.withColumn("retention_hours", explode(lit(list(retention_hours))))
        .groupBy("table_path", "retention_hours")
        .agg(
            sum_or_zero("files", is_expired).alias("expired_files"),
            sum_or_zero("bytes", is_expired).alias("expired_bytes"),
            F.sum("bytes").alias("stored_bytes"),
        )
    )


def find_outdated_manifests(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the new entries for each outdated manifest, with ``reason`` 'missing' or 'stale'.

    A folder with no remaining live files yields a single row with a null ``file_path``.
    """
    files = get_data_files(inventory).where(col("file_path").startswith("processed/"))
    reason = when(isnull("manifest_ts"), "missing").when(
        col("changed_ts") > col("manifest_ts"), "stale"
    )
    outdated_folders = (
        files.groupBy("folder")
        .agg(
            F.max(greatest("added_ts", "removed_ts")).alias("changed_ts"),
            bool_or("live").alias("has_live"),
        )
        .join(catalog, "folder", "left")
        .select("folder", "has_live", reason.alias("reason"))
        .dropna(subset="reason")
    )
    live_files = lookup_join(files.where("live"), outdated_folders, ["folder"])
    manifest_entries = live_files.select("folder", "file_path", "reason")
    empty_folders = outdated_folders.where(~col("has_live")).select("folder", "reason")
    return manifest_entries.unionByName(empty_folders, allowMissingColumns=True)


def detect_catalog_drift(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the partitions to 'add' or 'drop' to bring the catalog in sync with storage."""
    storage_partitions = (
        get_data_files(inventory)
        .where("live")
        .groupBy("folder")
        .agg(count("*").alias("live_files"), F.sum("size_bytes").alias("live_bytes"))
    )
    catalog_partitions = catalog.select("folder", lit(True).alias("listed"))
    action = when(isnull("live_files"), "drop").when(
        isnull("listed") & col("folder").rlike(PROCESSED_PARTITION_PATTERN), "add"
    )
    return (
        storage_partitions.join(catalog_partitions, "folder", "full")
        .select("folder", action.alias("catalog_action"), "live_files", "live_bytes")
        .dropna(subset="catalog_action")
        .fillna(0)
    )
