"""Helpers for partition values. Partition counts stay small (e.g. hourly) at any data volume."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Partition column values as strings. They are never null or empty.
Partition = tuple[str, ...]


def parse_partition_path(path: str, depth: int) -> Partition:
    """Parse partition values from the last ``depth`` segments (``column=value``) of ``path``."""
    segments = path.split("/")
    return tuple(
        unquote(part.partition("=")[2]) for part in segments[len(segments) - depth :]
    )


def format_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Format a partition as a relative Hive-style path. Values must not need escaping."""
    return "/".join(
        f"{name}={value}" for name, value in zip(columns, partition, strict=True)
    )


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df``."""
    partitions_df = df.select(
        *(col(name).cast("string") for name in columns)
    ).distinct()
    return {tuple(row) for row in partitions_df.collect()}


def create_partition_df(
    spark: SparkSession,
    schema: StructType,
    partitions: Iterable[Partition],
    **extra_columns: list[int],
) -> DataFrame:
    """Create a DataFrame with one row per partition, cast to ``schema``, plus ``extra_columns``."""
    partitions = list(partitions)
    columns = {
        name: pa.array([partition[index] for partition in partitions], pa.string())
        for index, name in enumerate(schema.names)
    }
    columns.update(
        {name: pa.array(values, pa.int64()) for name, values in extra_columns.items()}
    )
    casts = {field.name: col(field.name).cast(field.dataType) for field in schema}
    return spark.createDataFrame(pa.table(columns)).withColumns(casts)
