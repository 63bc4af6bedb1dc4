"""Plans that inspect the order and member topics."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.staging import union_with_label, create_workspace
from orderlake.reports import topics
from orderlake.sources.exports import ExportReader
from orderlake.streaming.heavy_owners import read_heavy_owners, start_owner_counters
from orderlake.streaming.runner import await_queries

TOPICS = {"order": "order_topic", "member": "member_topic"}
# Rate limits in messages per minute: underprovisioned, the production setting, and overprovisioned.
CANDIDATE_BATCH_LIMITS = (10, 1000, 100_000)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, including undeclared fields."""
    exports = ExportReader(spark, data_dir)
    records = {topic: exports.topic(name).read(spark) for topic, name in TOPICS.items()}
    return topics.detect_schema_drift(union_with_label("topic", records))


def normalize_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order event times sent as epoch seconds, milliseconds or microseconds."""
    return topics.normalize_event_times(
        ExportReader(spark, data_dir).topic("order_topic").read(spark)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset gaps left by lost messages, which ingestion skips without failing."""
    return topics.find_offset_gaps(_read_both_topics(spark, data_dir))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the per-minute message backlog under each candidate batch limit."""
    return topics.compute_backlog_by_batch_limit(
        _read_both_topics(spark, data_dir), CANDIDATE_BATCH_LIMITS
    )


def broker_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each broker partition's load to identify ingestion bottlenecks."""
    return topics.compute_partition_load(_read_both_topics(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter owners: all with at least 2% of the order stream, and none below 1%."""
    exports, lake = create_workspace(spark, data_dir)
    await_queries(start_owner_counters(exports.stream_in_batches("order_topic"), lake))
    return read_heavy_owners(lake)


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = ExportReader(spark, data_dir)
    return union_with_label(
        "topic", {topic: exports[name] for topic, name in TOPICS.items()}
    )
