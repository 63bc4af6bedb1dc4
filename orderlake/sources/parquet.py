"""Helpers for reading and writing plain Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake.session import get_shuffle_partitions, use_tuning_conf

# Hadoop's local file system writes a checksum sidecar for every file and, without the native
# library, spawns a process for each one. Parquet pages already have their own checksums.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_write_options(location: str) -> dict[str, str]:
    """Return the Spark write options for the file system of ``location``."""
    return _RAW_LOCAL_FS_OPTIONS if location.startswith("file:") else {}


def write_partitioned(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str],
    *,
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to a new directory as partitioned Parquet, optionally sorting each file.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    Disable it if the DataFrame already has the desired output layout.
    """
    spark = rows.sparkSession
    if rebalance and partition_by:
        num_tasks = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        rows = rows.hint("rebalance", num_tasks, *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    with use_tuning_conf(spark):
        rows.write.options(**get_write_options(location)).partitionBy(
            *partition_by
        ).parquet(location)


def build_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Build a file stream reader without Spark's default one-week ``maxFileAge`` limit."""
    return spark.readStream.schema(schema).option("maxFileAge", "10000000d")


def stream_files(
    spark: SparkSession, location: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive."""
    reader = build_file_stream_reader(spark, schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
