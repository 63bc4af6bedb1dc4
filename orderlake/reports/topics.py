"""Reports on topic payloads, offset gaps, partition load and backlog.

``records`` holds broker records with an additional ``topic`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from orderlake.functions import strict_json
from orderlake.functions.clock import MINUTE, period_index, period_start
from orderlake.functions.numbers import floor_div, sum_or_zero
from orderlake.operators.messages import EPOCH_UNITS
from orderlake.operators.timeline import previous_row, scan
from orderlake.schemas import MEMBER_MESSAGE_SCHEMA, ORDER_MESSAGE_SCHEMA

DECLARED_FIELDS = {
    "order": ORDER_MESSAGE_SCHEMA.names,
    "member": MEMBER_MESSAGE_SCHEMA.names,
}
# Value ranges used to infer the unit of an epoch timestamp.
EPOCH_RANGES = {
    "seconds": range(0, 10**11),
    "millis": range(10**11, 10**14),
    "micros": range(10**14, 10**17),
}
_OFFSETS_PER_SLICE = 1 << 16


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """List the top-level fields and JSON types producers send, and whether each is declared."""
    declared_keys = [
        f"{topic}/{name}" for topic, names in DECLARED_FIELDS.items() for name in names
    ]
    return (
        strict_json.explode_fields(records, "msg_value")
        .groupBy("topic", "field_name", "json_type")
        .agg(
            concat_ws("/", "topic", "field_name").isin(declared_keys).alias("declared"),
            count("*").alias("message_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def normalize_event_times(records: DataFrame) -> DataFrame:
    """Parse each message's event time, inferring the epoch unit from the value's magnitude."""
    timestamp_schema = StructType([ORDER_MESSAGE_SCHEMA["timestamp"]])
    messages = strict_json.with_object(
        records, "msg_value", timestamp_schema, "message"
    )
    raw_epoch = col("message.timestamp")
    epoch_value = col("epoch_value")
    unit, micros = lit("unknown"), lit(None)
    for unit_name, epoch_range in EPOCH_RANGES.items():
        in_range = epoch_value.between(epoch_range[0], epoch_range[-1])
        unit = when(in_range, unit_name).otherwise(unit)
        micros = when(in_range, epoch_value * EPOCH_UNITS[unit_name]).otherwise(micros)
    return messages.select(
        "partition_no", "offset_no", raw_epoch.alias("epoch_value")
    ).withColumns({"epoch_unit": unit, "event_ts": timestamp_micros(micros)})


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each broker partition."""
    offset = col("offset_no")
    with_previous = scan(
        records.select("topic", "partition_no", "offset_no", "broker_ts"),
        ["topic", "partition_no"],
        offset,
        floor_div(offset, _OFFSETS_PER_SLICE),
        lower=previous_row("offset_no", "broker_ts"),
    )
    first_missing = col("lower.offset_no") + 1
    return with_previous.where(first_missing < offset).select(
        "topic",
        "partition_no",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_count"),
        col("lower.broker_ts").alias("before_ts"),
        col("broker_ts").alias("after_ts"),
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each broker partition's message count, bytes, per-minute peak and topic share."""
    minute_stats = records.groupBy(
        "topic", "partition_no", period_index("broker_ts", MINUTE)
    ).agg(count("*").alias("messages"), sum_or_zero(length("msg_value")).alias("bytes"))
    partition_stats = minute_stats.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("message_bytes"),
        F.max("messages").alias("peak_per_minute"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    return partition_stats.withColumn(
        "message_share", col("message_count") / topic_total
    )


def compute_backlog_by_batch_limit(
    records: DataFrame, batch_limits: Sequence[int]
) -> DataFrame:
    """Compute the end-of-minute backlog when consuming at most ``batch_cap`` messages a minute.

    The backlog has a closed form: the maximum excess of arrivals over capacity across all
    intervals ending at the current minute. The windows see one row per minute, not per message.
    """
    by_minute = records.groupBy(
        "topic", period_start("broker_ts", MINUTE).alias("minute_start")
    )
    arrivals = by_minute.agg(count("*").alias("arrived")).select(
        "topic",
        explode(lit(list(batch_limits))).alias("batch_cap"),
        "minute_start",
        "arrived",
    )
    running_window = Window.partitionBy("topic", "batch_cap").orderBy("minute_start")
    limit = col("batch_cap")
    excess_at_end = F.sum("arrived").over(running_window) - limit * (
        period_index("minute_start", MINUTE) + 1
    )
    excess_at_start = col("excess") - col("arrived") + limit
    backlog = greatest(
        col("excess") - F.min(excess_at_start).over(running_window), lit(0)
    )
    return (
        arrivals.withColumn("excess", excess_at_end)
        .withColumn("backlog", backlog)
        .drop("excess")
    )
