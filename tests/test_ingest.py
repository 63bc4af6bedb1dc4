"""Tests for ingesting topics into the raw tables exactly once, with failures reported."""

import os
from pathlib import Path

import pytest
from orderlake.schemas import BROKER_RECORD_SCHEMA
from orderlake.sources.topics import ArchivedTopic, KafkaTopic, from_kafka_columns
from orderlake.streaming.runner import start, await_queries
from tests.support import (
    assert_rows_equal,
    utc_time,
    append_parquet_file,
    make_df,
    count_scanned_rows,
    append_messages,
)


@pytest.fixture
def topic(tmp_path) -> Path:
    return tmp_path / "orders"


def test_consumer_reads_only_assigned_partitions(spark, topic):
    for partition_no in range(4):
        append_parquet_file(
            topic,
            BROKER_RECORD_SCHEMA,
            [(0, partition_no, utc_time("10:00"), None, None)],
        )
    assert (
        count_scanned_rows(ArchivedTopic(str(topic), partitions=[1, 3]).read(spark))
        == 2
    )
    options = KafkaTopic("broker:9092", "orders", partitions=[1, 3]).source_options()
    assert (options["assign"], options.get("subscribe")) == ('{"orders": [1, 3]}', None)


def test_each_stream_uses_its_own_scheduler_pool(spark, lake, topic):
    append_messages(topic, None)
    pools = set()

    def record_pool(*_) -> None:
        pools.add(spark.sparkContext.getLocalProperty("spark.scheduler.pool"))

    source = ArchivedTopic(str(topic))
    await_queries(
        *(
            start(source.stream(spark), lake.checkpoint(name), record_pool)
            for name in "ab"
        )
    )
    record_pool()
    assert pools == {"a", "b", None}


def test_kafka_source_uses_earliest_offsets_and_custom_options():
    topic = KafkaTopic("broker:9092", "orders", {"kafka.security.protocol": "SASL_SSL"})
    assert (
        topic.source_options(1000).items()
        >= {
            "kafka.bootstrap.servers": "broker:9092",
            "kafka.security.protocol": "SASL_SSL",
            "subscribe": "orders",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": "1000",
        }.items()
    )
    assert "maxOffsetsPerTrigger" not in topic.source_options()
    assert "SASL_SSL" not in repr(topic)


def test_maps_kafka_columns_to_broker_record_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    renamed_df = from_kafka_columns(
        make_df(spark, kafka_schema, [(b"k", b"v", 3, 9, utc_time("10:00"))])
    )
    assert renamed_df.schema == BROKER_RECORD_SCHEMA
    assert_rows_equal(renamed_df, [(9, 3, utc_time("10:00"), b"k", b"v")])
