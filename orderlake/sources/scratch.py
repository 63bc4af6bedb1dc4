"""Scratch storage shared by all executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.parquet import get_write_options
from orderlake.sources.storage import Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in the shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave that unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"orderlake/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**get_write_options(path)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
