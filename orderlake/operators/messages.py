"""Message parsing, validation and serialization for the order and member topics.

A message is ``readable`` if it is a single UTF-8 JSON object. Field names are case-sensitive,
the last occurrence of a duplicate field wins and unknown fields are ignored. A missing or
invalid field becomes null without affecting the others. All functions support both batch and
streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    struct,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from orderlake.functions.clock import MILLISECOND, period_index
from orderlake.functions.strict_json import with_object
from orderlake.schemas import (
    MEMBER_MESSAGE_SCHEMA,
    MESSAGE_KEY_SCHEMA,
    ORDER_MESSAGE_SCHEMA,
    build_schema,
)

# 9999-12-31 23:59:59.999 UTC, the maximum valid message timestamp.
MAX_EPOCH_MILLIS = 253_402_300_799_999
# Microseconds per unit, for each Unix epoch unit that producers may use.
EPOCH_UNITS = {"seconds": 1_000_000, "millis": 1_000, "micros": 1}


def parse_orders(
    records: DataFrame, epoch_unit: str = "millis", **extra_fields: DataType
) -> DataFrame:
    """Parse broker records, adding the four order columns, ``extra_fields`` and ``readable``."""
    return _parse_records(
        records, build_schema(ORDER_MESSAGE_SCHEMA, **extra_fields), epoch_unit
    )


def parse_members(records: DataFrame, epoch_unit: str = "millis") -> DataFrame:
    """Parse broker records, adding the three member columns and the ``readable`` flag."""
    return _parse_records(records, MEMBER_MESSAGE_SCHEMA, epoch_unit)


def validate_orders(records: DataFrame, epoch_unit: str = "millis") -> DataFrame:
    """Parse order records and add the first rejection ``reason``, or null if valid."""
    parsed = with_object(
        parse_orders(records, epoch_unit), "msg_key", MESSAGE_KEY_SCHEMA, "_key"
    )
    reason = (
        _payload_error_reason()
        .when(col("order_id").isNull(), "no_order_id")
        .when(_is_owner_missing(), "no_owner")
        .when(col("order_value").isNull(), "no_value")
        .when(col("event_ts").isNull(), "no_time")
        .when(col("_key.order_id") != col("order_id"), "key_mismatch")
    )
    return parsed.withColumn("reason", reason).drop("_key")


def validate_members(
    records: DataFrame, tiers: DataFrame, epoch_unit: str = "millis"
) -> DataFrame:
    """Parse member records and add the first rejection ``reason``, or null if valid."""
    known_tiers = tiers.select("membership", lit(True).alias("_known"))
    reason = (
        _payload_error_reason()
        .when(_is_owner_missing(), "no_owner")
        .when(col("event_ts").isNull(), "no_time")
        .when(col("membership").isNull(), "no_tier")
        .when(col("_known").isNull(), "unknown_tier")
    )
    joined = parse_members(records, epoch_unit).join(known_tiers, "membership", "left")
    return joined.withColumn("reason", reason).drop("_known")


def with_order_messages(orders: DataFrame) -> DataFrame:
    """Add ``epoch_ms`` and the JSON-serialized ``msg_key`` and ``msg_value`` to each order."""
    epoch_ms = period_index("event_ts", MILLISECOND)
    payload = struct(
        "order_id", "order_owner", "order_value", epoch_ms.alias("timestamp")
    )
    json_options = {"ignoreNullFields": "false"}
    return orders.withColumns(
        {
            "epoch_ms": epoch_ms,
            "msg_key": to_json(struct("order_id"), json_options),
            "msg_value": to_json(payload, json_options),
        }
    )


def _parse_records(
    records: DataFrame, schema: StructType, epoch_unit: str
) -> DataFrame:
    columns = {name: col("_message")[name] for name in schema.names}
    epoch = columns.pop("timestamp")
    micros_per_unit = EPOCH_UNITS[epoch_unit]
    max_epoch = ((MAX_EPOCH_MILLIS + 1) * EPOCH_UNITS["millis"] - 1) // micros_per_unit
    columns["event_ts"] = timestamp_micros(
        when(epoch.between(0, max_epoch), epoch) * micros_per_unit
    )
    columns["readable"] = col("_message").isNotNull()
    messages = with_object(records, "msg_value", schema, "_message")
    return messages.withColumns(columns).drop("_message")


def _payload_error_reason() -> Column:
    is_empty = coalesce(length("msg_value"), lit(0)) == 0
    return when(is_empty, "empty").when(~col("readable"), "unreadable")


def _is_owner_missing() -> Column:
    return coalesce("order_owner", lit("")) == ""
