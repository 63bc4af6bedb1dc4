"""Spark session creation, scoped configuration overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; job results never depend on these settings.
TUNING_CONF = {
    # Write cost depends on file count as much as on data size, so avoid coalescing many small
    # partitions into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of a cached micro-batch to fit its data.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike legacy INT96, this type has statistics that let filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A distributed listing job is only worth its overhead when there are many folders.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}
APPLICATION_CONF = {
    **TUNING_CONF,
    # Each stream in an application runs in its own scheduler pool, which requires FAIR scheduling.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams rebuild their plans for each batch, and capturing call sites doubles that time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across batches and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_SMALL_BATCH_CONF = {
    **TUNING_CONF,
    # Let one task read many kilobyte-sized files.
    "spark.sql.files.openCostInBytes": "256k",
    # Spark generates explain output for every plan of every batch and retains the last 1,000.
    "spark.sql.ui.explainMode": "simple",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    name: str = "orderlake",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for orderlake jobs.

    Config precedence, highest first: ``extra_conf``, spark-submit options, ``APPLICATION_CONF``.
    """
    overrides = list((extra_conf or {}).items())
    # spark-submit options are only readable once the JVM starts. Launch it with the overrides,
    # since ``extra_conf`` may set its memory.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides).setAppName(name)
    for key, value in APPLICATION_CONF.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def override_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply ``overrides`` within a ``with`` block and restore the previous config on exit."""
    return _apply_and_restore_conf(
        spark, overrides, {key: spark.conf.get(key, None) for key in overrides}
    )


def use_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`override_conf`, but only for keys that are not already set on the session."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return _apply_and_restore_conf(spark, missing_conf, dict.fromkeys(missing_conf))


def use_tuning_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``TUNING_CONF`` as defaults to an externally created session."""
    return use_default_conf(spark, TUNING_CONF)


@contextmanager
def tuned_for_small_batches(spark: SparkSession) -> Iterator[None]:
    """Like :func:`use_tuning_conf`, for streams that run many small batches concurrently."""
    # Cap file listing, which would otherwise run one task per folder and starve the other streams.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(
            max(2, spark.sparkContext.defaultParallelism // 2)
        )
    }
    with (
        use_default_conf(spark, _SMALL_BATCH_CONF | listing_conf),
        # Each scan and stage broadcasts a few kilobytes, but allocates a whole block for them.
        _use_context_default(spark.sparkContext, "spark.broadcast.blockSize", "256k"),
    ):
        yield


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark removes unreferenced broadcasts and shuffle files.

    The ContextCleaner only detects them after a driver GC, which it requests every 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently. Once all have finished, return their results or raise."""
    with use_tuning_conf(spark), ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def _use_context_default(
    spark_context: SparkContext, key: str, value: str
) -> Iterator[None]:
    """Like :func:`use_default_conf`, for a SparkContext setting shared by all sessions."""
    # Access the JVM conf directly because getConf() returns a copy.
    conf = spark_context._jsc.sc().conf()
    was_set = conf.contains(key)
    conf.setIfMissing(key, value)
    try:
        yield
    finally:
        if not was_set:
            conf.remove(key)


@contextmanager
def _apply_and_restore_conf(
    spark: SparkSession,
    overrides: Mapping[str, str],
    previous_conf: Mapping[str, str | None],
) -> Iterator[None]:
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
