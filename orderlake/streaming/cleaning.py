"""Streams that validate, deduplicate or enrich messages before writing them to a table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType

from orderlake.functions.clock import hour_columns, utc_date
from orderlake.functions.keys import owner_group
from orderlake.operators.dedup import filter_new_orders
from orderlake.operators.latest import current_memberships
from orderlake.operators.merge import cached
from orderlake.operators.messages import parse_orders, validate_members, validate_orders
from orderlake.schemas import (
    BROKER_RECORD_SCHEMA,
    ORDER_SCHEMA,
    ORDER_COLUMNS,
    build_schema,
)
from orderlake.sources.lake import Lake
from orderlake.sources.partitions import collect_partitions
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Batch, Table, TableSpec
from orderlake.streaming.runner import start

REJECTED_ORDERS = TableSpec(
    "quarantine/order",
    build_schema(BROKER_RECORD_SCHEMA, reason=StringType()),
    ("reason",),
)
REJECTED_MEMBERS = TableSpec(
    "quarantine/member",
    build_schema(BROKER_RECORD_SCHEMA, membership=StringType(), reason=StringType()),
    ("reason",),
)
DISTINCT_ORDERS = TableSpec(
    "distinct_orders",
    build_schema(ORDER_SCHEMA, event_date=DateType()),
    ("event_date",),
)
ENRICHED_MESSAGES = TableSpec(
    "enriched_messages",
    build_schema(
        build_schema(partition_no=LongType(), offset_no=LongType()),
        ORDER_SCHEMA,
        membership=StringType(),
        broker_date=DateType(),
    ),
    ("broker_date",),
)


def start_order_validation(
    records: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    epoch_unit: str = "millis",
) -> StreamingQuery:
    """Ingest valid orders into the raw table and quarantine the rest in ``REJECTED_ORDERS``."""
    raw_table = lake.raw_orders
    quarantine_table = lake.table(REJECTED_ORDERS)

    def validate_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated_df = validate_orders(batch_df, epoch_unit).withColumns(
            hour_columns("broker_ts")
        )
        _route_validated_rows(validated_df, raw_table, quarantine_table, batch)

    return start(records, lake.checkpoint("order_validation"), validate_batch, every)


def start_member_validation(
    records: DataFrame,
    tiers_df: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    epoch_unit: str = "millis",
) -> StreamingQuery:
    """Ingest valid events into the raw table and quarantine the rest in ``REJECTED_MEMBERS``."""
    raw_table = lake.raw_members
    quarantine_table = lake.table(REJECTED_MEMBERS)

    def validate_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated_df = validate_members(batch_df, tiers_df, epoch_unit).withColumn(
            "owner_group", owner_group()
        )
        _route_validated_rows(validated_df, raw_table, quarantine_table, batch)

    return start(records, lake.checkpoint("member_validation"), validate_batch, every)


def start_order_dedup(
    records: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    epoch_unit: str = "millis",
) -> StreamingQuery:
    """Append the first occurrence of each order revision to ``DISTINCT_ORDERS``.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Each batch
    is deduplicated against the target table instead. Duplicates share an event date, so only the
    batch's date partitions are read.
    """
    target = lake.table(DISTINCT_ORDERS)
    orders_df = parse_orders(records, epoch_unit).select(*ORDER_COLUMNS)
    orders_df = orders_df.dropna(subset=["order_id", "event_ts"])

    def append_new_orders(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.distinct().withColumn("event_date", utc_date("event_ts"))
        ) as candidates_df:
            snapshot = target.snapshot().only(
                collect_partitions(candidates_df, target.partition_by)
            )
            target.append(filter_new_orders(candidates_df, snapshot.read()), batch)

    return start(orders_df, lake.checkpoint("order_dedup"), append_new_orders, every)


def start_order_enrichment(
    records: DataFrame,
    members: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    epoch_unit: str = "millis",
) -> StreamingQuery:
    """Append each order message to ``ENRICHED_MESSAGES`` with its owner's last known tier.

    ``members`` is reduced to one row per owner once at startup, rather than in every batch.
    """
    target = lake.table(ENRICHED_MESSAGES)
    memberships_df = materialize(
        current_memberships(members).drop("event_ts"), "memberships"
    )
    orders_df = parse_orders(records, epoch_unit).select(
        "partition_no",
        "offset_no",
        *ORDER_COLUMNS,
        utc_date("broker_ts").alias("broker_date")
    )

    def append_enriched(batch_df: DataFrame, batch: Batch) -> None:
        target.append(batch_df.join(memberships_df, "order_owner", "left"), batch)

    return start(orders_df, lake.checkpoint("order_enrichment"), append_enriched, every)


def _route_validated_rows(
    validated_df: DataFrame, raw_table: Table, quarantine_table: Table, batch: Batch
) -> None:
    is_rejected = col("reason").isNotNull()
    # Only quarantined rows need the raw bytes, so null them out in valid rows before caching.
    payload_columns = {
        name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")
    }
    with cached(validated_df.withColumns(payload_columns)) as cached_df:
        raw_table.append(cached_df.where(~is_rejected), batch)
        quarantine_table.append(cached_df.where(is_rejected), batch)
