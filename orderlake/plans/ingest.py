"""Plans that ingest messages into the raw tables or export raw rows as messages."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegerType, StringType

from orderlake.operators.dedup import deduplicate_orders, replay_orders
from orderlake.operators.messages import parse_orders, with_order_messages
from orderlake.plans.staging import (
    union_with_label,
    aggregate_by_ingest_hour,
    store,
    create_workspace,
)
from orderlake.schemas import (
    INGEST_COLUMNS,
    MEMBER_COLUMNS,
    ORDER_COLUMNS,
    RAW_ORDER_SCHEMA,
    build_schema,
)
from orderlake.sources.table import TableSpec
from orderlake.sources.topics import ArchivedTopic, to_kafka_columns
from orderlake.streaming import cleaning
from orderlake.streaming.ingest import (
    Pace,
    ingest_topics,
    raw_order_rows,
    start_member_ingest,
    start_order_ingest,
)
from orderlake.streaming.runner import start, supervised, await_queries

NUM_WRITERS = 4
CHANNEL_ADDED_AT = datetime(2023, 1, 4, 12, tzinfo=UTC)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic in size-limited micro-batches and return the raw order table."""
    exports, lake = create_workspace(spark, data_dir)
    topic, batch_limit = exports.topic_in_batches("order_topic")
    await_queries(
        start_order_ingest(
            topic, lake.raw_orders, lake.checkpoint("orders"), Pace(batch_limit)
        )
    )
    return lake.raw_orders.read()


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the member topic in size-limited micro-batches and return the raw member table."""
    exports, lake = create_workspace(spark, data_dir)
    topic, batch_limit = exports.topic_in_batches("member_topic")
    await_queries(
        start_member_ingest(
            topic, lake.raw_members, lake.checkpoint("members"), Pace(batch_limit)
        )
    )
    return lake.raw_members.read().select(*MEMBER_COLUMNS)


def ingest_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics concurrently and summarize the ingested rows per topic and owner."""
    exports, lake = create_workspace(spark, data_dir)
    ingest_topics(
        spark, lake.root, exports.topic("order_topic"), exports.topic("member_topic")
    )
    tables = {"order": lake.raw_orders, "member": lake.raw_members}
    ingested_by_topic = {
        topic: table.read().select("order_owner", "event_ts")
        for topic, table in tables.items()
    }
    return (
        union_with_label("topic", ingested_by_topic)
        .groupBy("topic", "order_owner")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def concurrent_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic partitions across four streams that append concurrently to one table.

    Returns the row count and total order value per writer and ingest hour.
    """
    exports, lake = create_workspace(spark, data_dir)
    schema = build_schema(RAW_ORDER_SCHEMA, writer_no=IntegerType())
    table = lake.table(TableSpec("raw/order", schema, INGEST_COLUMNS))
    topic = exports.topic("order_topic")
    partitions = exports["order_topic"].select("partition_no").distinct().collect()
    with supervised() as queries:
        for writer_no in range(NUM_WRITERS):
            assignment = [
                partition
                for (partition,) in partitions
                if partition % NUM_WRITERS == writer_no
            ]
            orders_df = raw_order_rows(
                parse_orders(replace(topic, partitions=assignment).stream(spark))
            )
            orders_df = orders_df.withColumn("writer_no", lit(writer_no))
            queries.append(
                start(orders_df, lake.checkpoint(f"orders_{writer_no}"), table.append)
            )
        await_queries(*queries)
    return aggregate_by_ingest_hour(table.read(), within=("writer_no",))


def widen_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest part of the order topic, evolve the schema to add ``channel``, and resume."""
    exports, lake = create_workspace(spark, data_dir)
    topic = ArchivedTopic(f"{lake.root}/order_topic")
    checkpoint = lake.checkpoint("orders")
    is_before_schema_change = col("broker_ts") < lit(CHANNEL_ADDED_AT)

    def publish_and_ingest(messages_df: DataFrame) -> None:
        messages_df.write.parquet(topic.location, "append")
        await_queries(start_order_ingest(topic, lake.raw_orders, checkpoint))

    publish_and_ingest(exports["order_topic"].where(is_before_schema_change))
    lake.raw_orders.add_column("channel", StringType())
    publish_and_ingest(exports["order_topic"].where(~is_before_schema_change))
    return lake.raw_orders.read().select(*ORDER_COLUMNS, "channel", *INGEST_COLUMNS)


def quarantine_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order stream; return quarantined messages and their rejection reasons."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(
        cleaning.start_order_validation(
            exports.topic("order_topic").stream(spark), lake
        )
    )
    return (
        lake.table(cleaning.REJECTED_ORDERS)
        .read()
        .select("partition_no", "offset_no", "reason")
    )


def quarantine_member_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the member stream against known tiers; return quarantined messages and reasons."""
    exports, lake = create_workspace(spark, data_dir)
    records_df = exports.topic("member_topic").stream(spark)
    tiers_df = exports["membership_tiers"]
    await_queries(cleaning.start_member_validation(records_df, tiers_df, lake))
    rejected_df = lake.table(cleaning.REJECTED_MEMBERS).read()
    return rejected_df.select("partition_no", "offset_no", "reason", "membership")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed order revisions, regardless of how often or how late they are resent."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(
        cleaning.start_order_dedup(exports.stream_in_batches("order_topic"), lake)
    )
    return lake.table(cleaning.DISTINCT_ORDERS).read().select(*ORDER_COLUMNS)


def stream_enrich_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order message on arrival with its owner's latest stored tier."""
    exports, lake = create_workspace(spark, data_dir)
    records_df = exports.topic("order_topic").stream(spark)
    members_df = exports["raw_members"]
    await_queries(cleaning.start_order_enrichment(records_df, members_df, lake))
    return lake.table(cleaning.ENRICHED_MESSAGES).read().drop("broker_date")


def replay_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order topic into a partially loaded raw table and return the appended rows."""
    exports, lake = create_workspace(spark, data_dir)
    store(lake.raw_orders, exports["raw_orders"])
    return replay_orders(exports.topic("order_topic"), lake.raw_orders)


def dedup_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate raw orders caused by retries, then save and return the result."""
    exports, lake = create_workspace(spark, data_dir)
    return lake.save(
        "clean_orders", deduplicate_orders(exports["raw_orders"]), INGEST_COLUMNS
    )


def export_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders as keyed JSON messages, ready for Spark's Kafka sink."""
    exports, lake = create_workspace(spark, data_dir)
    messages_df = with_order_messages(
        exports["raw_orders"].select(*ORDER_COLUMNS)
    ).drop("event_ts")
    records_df = to_kafka_columns(messages_df)
    output_path = f"{lake.root}/order_messages"
    records_df.write.parquet(output_path)
    decoded_columns = {
        f"msg_{name}": col(name).cast("string") for name in ("key", "value")
    }
    exported_df = spark.read.schema(records_df.schema).parquet(output_path)
    return exported_df.withColumns(decoded_columns).select(*messages_df.columns)
