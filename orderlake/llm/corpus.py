"""Helpers for reading corpus tables, building document keys and applying Arrow UDFs to text."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from orderlake.llm.words import split_batch
from orderlake.session import use_default_conf
from orderlake.sources.storage import Folder

# With a few numeric columns, a broadcast of this many rows takes tens of megabytes.
_BROADCAST_ROWS = 1_000_000
# On-disk bytes of text per task, enough for processing time to outweigh task startup overhead.
_TASK_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition a small single-file table to use more cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = Folder(spark, data_dir).size(f"{name}.parquet") // _TASK_BYTES
    should_repartition = 1 < max_tasks <= 16 * num_cores and len(df.inputFiles()) == 1
    return df.repartition(min(num_cores, max_tasks)) if should_repartition else df


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key that sorts by ``doc_id``, with null IDs last.

    A hash of ``content_cols`` distinguishes rows with null or duplicate IDs.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id,
        xxhash64(*(xxhash64(name) for name in content_cols)).alias("contents"),
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small, to avoid shuffling the text side of a join.

    Expects a materialized DataFrame with a few numeric columns. Larger inputs join as usual.
    """
    return broadcast(keys_df) if keys_df.count() <= _BROADCAST_ROWS else keys_df


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default batches reach 64 MB, and the JVM and Python each hold several of them off-heap.
    """
    return use_default_conf(spark, {_BATCH_SETTING: _BATCH_BYTES})


def enable_small_arrow_batches(spark: SparkSession) -> None:
    """Apply :func:`small_arrow_batches` for the rest of the session, to cover lazy evaluation."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF after :func:`sanitize_text`, in chunks of a few megabytes."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in split_batch(texts)])

    return process_batch(sanitize_text(text))
