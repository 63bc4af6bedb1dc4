"""Helpers to start and await streaming queries that apply each batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.clock import MILLISECOND
from orderlake.session import use_default_conf, override_conf, use_tuning_conf
from orderlake.sources.storage import Folder
from orderlake.sources.table import Batch

POLL_SECONDS = 0.2
# Serialize query startup across threads, since it temporarily overrides the session config.
_START_LOCK = Lock()
# On a local disk, Spark's default checkpoint file manager spawns several processes per rename,
# although a plain rename is just as atomic there.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, Batch], object],
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its idempotency key.

    With a trigger interval ``every``, the query runs until stopped; otherwise it processes the
    available data and terminates. A batch replayed after a failure keeps its key, so tables can
    detect the replay. A new checkpoint gets a new writer ID, so its batches never look like replays.
    With ``output_mode`` 'update', an aggregation emits the groups that each batch changed.
    """
    spark = stream_df.sparkSession
    checkpoint = Folder(spark, checkpoint_path)
    writer_id = get_writer_id(checkpoint)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution. Re-enable it for the downstream
        # writes, which need it to split skewed partitions and no longer touch the state.
        with override_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, Batch(writer_id, batch_id))

    trigger = {"availableNow": True}
    if every is not None:
        trigger = {"processingTime": f"{every // MILLISECOND} milliseconds"}
    with (
        _START_LOCK,
        use_tuning_conf(spark),
        use_default_conf(spark, _LOCAL_CHECKPOINT_CONF if checkpoint.is_local else {}),
        _scheduler_pool(spark, checkpoint_path.rpartition("/")[2]),
    ):
        stream_writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return stream_writer.start(
            outputMode=output_mode, checkpointLocation=checkpoint_path
        )


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, Batch], object],
) -> None:
    """Run ``process_batch`` on all data that arrived since the last run, and wait for completion."""
    # A file source lists directories using the config of the session that defined it.
    with use_tuning_conf(stream_df.sparkSession):
        await_queries(start(stream_df, checkpoint_path, process_batch))


def get_writer_id(checkpoint: Folder) -> str:
    """Return the stable writer ID under which this checkpoint's query commits its batches."""
    return checkpoint.decided_once("writer", lambda: uuid4().hex)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with supervised(*queries):
        pending = list(queries)
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(POLL_SECONDS)
            ]


@contextmanager
def supervised(*queries: StreamingQuery) -> Iterator[list[StreamingQuery]]:
    """Yield a list of queries that callers may extend, and stop them all on exit."""
    running = list(queries)
    try:
        yield running
    finally:
        for query in running:
            query.stop()


@contextmanager
def _scheduler_pool(spark: SparkSession, pool_name: str) -> Iterator[None]:
    """Temporarily set this thread's fair scheduler pool, which any query it starts inherits."""
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(key)
    sc.setLocalProperty(key, pool_name)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_pool)
