"""Order deduplication by id, owner, value and event time, treating nulls as equal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from orderlake.functions.clock import hour_columns
from orderlake.operators.messages import parse_orders
from orderlake.schemas import INGEST_COLUMNS, ORDER_COLUMNS
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Table
from orderlake.sources.topics import Topic


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the earliest committed row of each distinct order, with its row count in ``copies``."""
    commit_info = struct("commit_ts", *INGEST_COLUMNS)
    return (
        orders.groupBy(*ORDER_COLUMNS)
        .agg(F.min(commit_info).alias("first"), count("*").alias("copies"))
        .select(*ORDER_COLUMNS, "first.*", "copies")
        .select(*ORDER_COLUMNS, *INGEST_COLUMNS, "commit_ts", "copies")
    )


def filter_new_orders(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates missing from ``stored``. Candidates must already be deduplicated.

    The stored side is far larger, so a semi join on a hash first reduces it to likely matches.
    That join avoids a shuffle whenever Spark finds the candidates small enough to broadcast.
    """
    content = struct(*ORDER_COLUMNS)
    content_hash = xxhash64(*ORDER_COLUMNS).alias("_digest")
    existing = (
        stored.select(content.alias("_content"), content_hash)
        .join(candidates.select(content_hash), "_digest", "left_semi")
        .select("_content")
        .distinct()
    )
    unmatched = candidates.withColumn("_content", content).join(
        existing, "_content", "left_anti"
    )
    return unmatched.drop("_content")


def replay_orders(topic: Topic, raw_orders: Table) -> DataFrame:
    """Append the distinct orders in ``topic`` that are missing from the table, and return them.

    This recovers from a lost checkpoint. The append is atomic and deduplicated by content, so an
    interrupted or repeated replay creates no duplicates.
    """
    topic_orders = (
        parse_orders(topic.read(raw_orders.spark), topic.epoch_unit)
        .dropna("all", subset=list(ORDER_COLUMNS))
        .groupBy(*ORDER_COLUMNS)
        .agg(F.min("broker_ts").alias("broker_ts"))
    )
    before = raw_orders.snapshot()
    missing = filter_new_orders(materialize(topic_orders, "replayed"), before.read())
    raw_orders.append(
        missing.withColumns(hour_columns("broker_ts")), before.next_batch("replay")
    )
    return raw_orders.snapshot().since(before).read()
