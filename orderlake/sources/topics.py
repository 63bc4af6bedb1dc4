"""Topic sources that read broker records from Kafka or from Parquet archives."""

import json
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from orderlake.schemas import BROKER_RECORD_SCHEMA
from orderlake.sources.parquet import stream_files, get_write_options
from orderlake.sources.storage import Folder, parallel_for_each

# A topic partition with more new messages than this is split across multiple tasks.
_MESSAGES_PER_TASK = 1_000_000


class Topic(Protocol):
    """A source of records that conform to ``BROKER_RECORD_SCHEMA``."""

    # Unit of the producers' epoch timestamps: 'seconds', 'millis' or 'micros'.
    epoch_unit: str
    # Topic partitions assigned to this consumer when several share a topic; all by default.
    partitions: Sequence[int] | None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self, spark: SparkSession, max_messages: int | None = None) -> DataFrame:
        """Stream from the start of the topic, with at most ``max_messages`` per micro-batch."""


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. Requires Spark's Kafka connector; pass auth settings in ``options``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    epoch_unit: str = "millis"
    partitions: Sequence[int] | None = None

    def source_options(self, max_messages: int | None = None) -> dict[str, str]:
        """Build the Kafka source options. Lost messages are skipped rather than failing the job."""
        assignment = {"assign": json.dumps({self.name: self.partitions})}
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            **({"subscribe": self.name} if self.partitions is None else assignment),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if max_messages is not None:
            base_options["maxOffsetsPerTrigger"] = str(max_messages)
        return {**base_options, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, spark: SparkSession, max_messages: int | None = None) -> DataFrame:
        options = self.source_options(max_messages)
        return from_kafka_columns(spark.readStream.load(format="kafka", **options))


@dataclass(frozen=True)
class ArchivedTopic:
    """Broker records archived as Parquet files.

    Micro-batches read whole files. The message limit is converted to a file limit using
    ``messages_per_file`` if set, or else the largest file's row count at startup. A file that
    exceeds the message limit fails the stream; use :meth:`split` to create smaller files.
    """

    location: str
    messages_per_file: int | None = None
    # Number of parsing tasks, for archives with too few files to use all cores.
    tasks: int | None = None
    epoch_unit: str = "millis"
    partitions: Sequence[int] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(self._stored(spark))

    def stream(self, spark: SparkSession, max_messages: int | None = None) -> DataFrame:
        if max_messages is None:
            return self._spread(
                stream_files(spark, self.location, BROKER_RECORD_SCHEMA)
            )
        error_message = f"{self.location} has a file of over {max_messages} messages; split the archive"
        messages_per_file = (
            self.messages_per_file or self.largest_file(spark) or max_messages
        )
        if messages_per_file > max_messages:
            raise ValueError(error_message)
        df = stream_files(
            spark,
            self.location,
            BROKER_RECORD_SCHEMA,
            max_messages // messages_per_file,
        )
        within_limit = assert_true(
            col("_metadata.row_index") < max_messages, error_message
        ).isNull()
        return self._spread(df.where(within_limit))

    def largest_file(self, spark: SparkSession) -> int | None:
        """Return the maximum message count per file, or None if the archive is empty."""
        counts_df = self._stored(spark).groupBy("_metadata.file_path").count()
        return counts_df.agg(F.max("count")).first()[0]

    def split(self, spark: SparkSession, location: str, messages_per_file: int) -> Self:
        """Copy the archive to a new directory as smaller files that stream in arrival order."""
        df = self._stored(spark)
        target = Folder(spark, location)
        sort_columns = ("broker_ts", "partition_no", "offset_no")
        num_tasks = max(1, ceil(df.count() / _MESSAGES_PER_TASK))
        writer = (
            df.repartitionByRange(num_tasks, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write
        )
        writer.options(
            maxRecordsPerFile=messages_per_file, **get_write_options(target.location)
        )
        writer.parquet(target.location)

        # Streams order files by mtime, but tasks write in parallel. Reset mtimes in filename order.
        def parse_task_and_file_index(name: str) -> list[int]:
            return list(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))

        filenames = sorted(target.find("part-*"), key=parse_task_and_file_index)
        start_millis = round(time.time() * 1000) - len(filenames)
        parallel_for_each(
            lambda i: target.stamp(filenames[i], start_millis + i),
            range(len(filenames)),
        )
        return replace(
            self, location=location, messages_per_file=messages_per_file, tasks=None
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BROKER_RECORD_SCHEMA).parquet(self.location)

    def _spread(self, df: DataFrame) -> DataFrame:
        if self.partitions is not None:
            df = df.where(col("partition_no").isin(*self.partitions))
        return df.repartition(self.tasks, "offset_no") if self.tasks else df


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``BROKER_RECORD_SCHEMA``."""
    return df.select(
        col("offset").alias("offset_no"),
        col("partition").cast("bigint").alias("partition_no"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_columns(df: DataFrame) -> DataFrame:
    """Encode ``msg_key`` and ``msg_value`` as UTF-8 ``key`` and ``value`` for Spark's Kafka sink.

    Other columns are passed through and ignored by the sink.
    """
    encoded_columns = {
        name: col(f"msg_{name}").cast("binary") for name in ("key", "value")
    }
    return df.withColumns(encoded_columns).drop("msg_key", "msg_value")
