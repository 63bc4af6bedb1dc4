"""Test helpers for building small inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.operators.skew import MIN_TASK_ROWS_CONF
from orderlake.schemas import BROKER_RECORD_SCHEMA
from orderlake.sources.table import Table

DEFAULT_DATE = "2023-01-03"
# Forces small inputs through the large-data code paths: hot keys are split and auto-broadcast is off.
LARGE_DATA_CONF = {
    MIN_TASK_ROWS_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Session overrides for the datasets every plan runs on. The edge-case dataset also gets edge-case settings.
SESSION_CONF_BY_DATASET = {
    "sample": {},
    "awkward": {"spark.sql.session.timeZone": "Pacific/Chatham", **LARGE_DATA_CONF},
    "empty": {},
}


def utc_time(time: str) -> datetime:
    """Parse a full timestamp, or a time of day on ``DEFAULT_DATE``, as UTC."""
    return datetime.fromisoformat(
        time if "-" in time else f"{DEFAULT_DATE} {time}"
    ).replace(tzinfo=UTC)


def to_epoch_millis(time: datetime) -> int:
    return round(time.timestamp() * 1000)


def get_ingest_partition(time: datetime) -> tuple[str, ...]:
    """Return the ingest partition values (year, month, day, hour) for a timestamp."""
    return tuple(time.strftime("%y %m %d %H").split())


def make_raw_order(order_id, time: str, owner="ann", value=1) -> tuple:
    """Build a raw order row whose ingest partition matches its event hour."""
    return order_id, owner, value, utc_time(time), *get_ingest_partition(utc_time(time))


def make_enriched_order(
    order_id, time: str, tier="Jade", owner="ann", value=1
) -> tuple:
    """Build a curated or processed order row whose ingest partition matches its event hour."""
    return (
        order_id,
        owner,
        value,
        utc_time(time),
        tier,
        *get_ingest_partition(utc_time(time)),
    )


def make_order_message(order_id, time: str, owner="ann", value=1) -> bytes:
    fields = {"order_id": order_id, "order_owner": owner, "order_value": value}
    return json.dumps({**fields, "timestamp": to_epoch_millis(utc_time(time))}).encode()


def make_member_message(time: str, tier="Jade", owner="ann") -> bytes:
    fields = {
        "order_owner": owner,
        "membership": tier,
        "timestamp": to_epoch_millis(utc_time(time)),
    }
    return json.dumps(fields).encode()


def make_broker_records(
    messages: Iterable[bytes | None], first_offset=0, arrival="12:00"
) -> list[tuple]:
    """Wrap ``messages`` in broker records with null keys."""
    return [
        (offset, 0, utc_time(arrival), None, payload)
        for offset, payload in enumerate(messages, first_offset)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_parquet_file(
    directory: Path, schema: StructType, rows: Iterable[Sequence]
) -> None:
    """Add a Parquet file to ``directory``, setting its mtime so streams read it after existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    pq.write_table(make_arrow_table(schema, rows), directory / f"{file_index}.parquet")
    mtime = utc_time("12:00").timestamp() + file_index
    os.utime(directory / f"{file_index}.parquet", (mtime, mtime))


def append_messages(topic: Path, *messages: bytes | None, arrival="12:00") -> None:
    """Append one file of messages to an archived topic."""
    first_offset = 1000 * len(list(topic.glob("*")))
    append_parquet_file(
        topic,
        BROKER_RECORD_SCHEMA,
        make_broker_records(messages, first_offset, arrival),
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and floats rounded to nine decimal places."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return round(value, 9) if isinstance(value, float) else value

    selected = table.select(columns or table.column_names)
    return [tuple(map(normalize, row.values())) for row in selected.to_pylist()]


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], *columns: str
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    assert Counter(collect_rows(result, *columns)) == Counter(expected)


def get_files_by_partition(table: Table) -> dict[tuple, set[str]]:
    """Return the active data files of each partition."""
    files: dict[tuple, set[str]] = {}
    for path, *partition in collect_rows(
        table.snapshot().files(), "file_path", *table.partition_by
    ):
        files.setdefault(tuple(partition), set()).add(path)
    return files


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with an assertion that fails any task evaluating its rows."""
    return df.repartition(1).where(
        assert_true(spark_partition_id() < 0, "crash").isNull()
    )


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the Parquet scan. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_tasks_per_stage(spark: SparkSession, query: StreamingQuery) -> list[int]:
    """Return the task count of each stage the streaming query has run so far."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return [stage.numTasks for stage in stages if stage]
