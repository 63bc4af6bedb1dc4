"""Explicit schemas. Nothing is inferred, so a partition value such as ``03`` stays a string."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


BROKER_RECORD_SCHEMA = build_schema(
    offset_no=LongType(),
    partition_no=LongType(),
    broker_ts=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
# JSON message schemas. Timestamps are milliseconds since the Unix epoch.
MESSAGE_KEY_SCHEMA = build_schema(order_id=LongType())
ORDER_MESSAGE_SCHEMA = build_schema(
    order_id=LongType(),
    order_owner=StringType(),
    order_value=IntegerType(),
    timestamp=LongType(),
)
MEMBER_MESSAGE_SCHEMA = build_schema(
    order_owner=StringType(), membership=StringType(), timestamp=LongType()
)

ORDER_SCHEMA = build_schema(
    order_id=LongType(),
    order_owner=StringType(),
    order_value=IntegerType(),
    event_ts=TimestampType(),
)
MEMBER_SCHEMA = build_schema(
    order_owner=StringType(), membership=StringType(), event_ts=TimestampType()
)
INGEST_HOUR_SCHEMA = build_schema(
    ingest_year=StringType(),
    ingest_month=StringType(),
    ingest_day=StringType(),
    ingest_hour=StringType(),
)

RAW_ORDER_SCHEMA = build_schema(ORDER_SCHEMA, INGEST_HOUR_SCHEMA)
RAW_MEMBER_SCHEMA = build_schema(MEMBER_SCHEMA, owner_group=IntegerType())
# The curated and processed tables share this schema.
ENRICHED_ORDER_SCHEMA = build_schema(
    ORDER_SCHEMA, build_schema(membership=StringType()), INGEST_HOUR_SCHEMA
)

LAKE_FILE_SCHEMA = build_schema(
    file_path=StringType(),
    size_bytes=LongType(),
    added_ts=TimestampType(),
    removed_ts=TimestampType(),
)
CATALOG_PARTITION_SCHEMA = build_schema(
    folder=StringType(), manifest_ts=TimestampType()
)
MEMBERSHIP_TIER_SCHEMA = build_schema(membership=StringType(), tier_rank=IntegerType())

ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
MEMBER_COLUMNS = tuple(MEMBER_SCHEMA.names)
INGEST_COLUMNS = tuple(INGEST_HOUR_SCHEMA.names)
RAW_ORDER_COLUMNS = tuple(RAW_ORDER_SCHEMA.names)
ENRICHED_COLUMNS = tuple(ENRICHED_ORDER_SCHEMA.names)
