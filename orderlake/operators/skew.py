"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from orderlake.session import get_shuffle_partitions

# Session config for the row count at or below which a key is never worth splitting.
MIN_TASK_ROWS_CONF = "spark.orderlake.minTaskRows"
_DEFAULT_MIN_TASK_ROWS = "100000"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` that have more than ``task_rows`` rows.

    The choice of hot keys only affects how work is distributed across tasks, never the results.
    """

    column: str
    task_rows: int
    # The number of tasks needed per hot key, in descending order of row count.
    lanes: dict[Any, int]

    @classmethod
    def of(cls, column: str, *dfs: DataFrame) -> Self:
        """Detect hot keys across ``dfs``, which should be materialized. Only ``column`` is read.

        A hot key has more than half the rows of an average shuffle partition, so there are
        fewer than twice as many hot keys as shuffle partitions, regardless of input size.
        """
        keys = reduce(DataFrame.union, (df.select(column) for df in dfs))
        spark, row_count = keys.sparkSession, keys.count()
        half_partition_rows = ceil(row_count / (2 * get_shuffle_partitions(spark)))
        task_rows = max(
            half_partition_rows,
            int(spark.conf.get(MIN_TASK_ROWS_CONF, _DEFAULT_MIN_TASK_ROWS)),
        )
        if row_count <= task_rows:
            return cls(column, task_rows, {})
        hot_counts = (
            keys.groupBy(column).count().where(col("count") > task_rows).collect()
        )
        hot_counts.sort(key=lambda row: -row["count"])
        return cls(
            column,
            task_rows,
            {key: ceil(count / task_rows) for key, count in hot_counts},
        )

    def is_hot(self) -> Column:
        """Check whether a row has a hot key."""
        key = col(self.column)
        non_null_keys = [value for value in self.lanes if value is not None]
        is_hot_key = key.isin(non_null_keys) if non_null_keys else lit(False)
        return is_hot_key | key.isNull() if None in self.lanes else is_hot_key


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup`` table that was grouped by ``keys``.

    Adaptive query execution only splits a skewed partition when the join shuffles both sides
    itself. A plain join would reuse the lookup's partitioning and send the whole key to one task.
    Adding a hash as an extra join key prevents that, and still lets a small lookup be broadcast.
    """
    # Cast first, since equal numbers of different widths would hash differently.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    df, lookup = df.withColumn("_digest", key_hash), lookup.withColumn(
        "_digest", key_hash
    )
    return df.join(lookup, ["_digest", *keys], how).drop("_digest")
