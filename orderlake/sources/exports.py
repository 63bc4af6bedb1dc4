"""Reader for a folder of Parquet exports, each a file or folder named ``<name>.parquet``."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from orderlake import schemas
from orderlake.schemas import build_schema
from orderlake.sources.parquet import stream_files
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.storage import Folder
from orderlake.sources.topics import ArchivedTopic

EXPORT_SCHEMAS = {
    "order_topic": schemas.BROKER_RECORD_SCHEMA,
    "member_topic": schemas.BROKER_RECORD_SCHEMA,
    "raw_orders": build_schema(schemas.RAW_ORDER_SCHEMA, commit_ts=TimestampType()),
    "raw_members": build_schema(schemas.MEMBER_SCHEMA, commit_ts=TimestampType()),
    "curated_orders": build_schema(
        schemas.ENRICHED_ORDER_SCHEMA, commit_ts=TimestampType()
    ),
    "curated_recent": build_schema(
        schemas.ENRICHED_ORDER_SCHEMA, commit_ts=TimestampType()
    ),
    "processed_orders": schemas.ENRICHED_ORDER_SCHEMA,
    "restated_orders": schemas.RAW_ORDER_SCHEMA,
    "lake_files": schemas.LAKE_FILE_SCHEMA,
    "catalog_partitions": schemas.CATALOG_PARTITION_SCHEMA,
    "membership_tiers": schemas.MEMBERSHIP_TIER_SCHEMA,
}

# Target number of micro-batches for jobs that process a backlog incrementally.
NUM_BATCHES = 3
# Stored message bytes per task at which processing time outweighs task startup overhead.
_TASK_BYTES = 512 << 10
_FILE_BYTES = 128 << 20


class ExportReader:
    """Reads the exports in ``folder`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._location(name))

    def size(self, name: str) -> int:
        """Return the storage size of an export in bytes."""
        return self.folder.size(f"{name}.parquet")

    def topic(self, name: str) -> ArchivedTopic:
        """Return an export of broker records as a topic that is consumed in a single batch."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = self._tasks_for(self.size(name))
        needs_more_tasks = len(self[name].inputFiles()) < num_tasks <= num_cores
        return ArchivedTopic(
            self._location(name), tasks=num_tasks if needs_more_tasks else None
        )

    def stream_in_batches(self, name: str) -> DataFrame:
        """Read an export as a stream of about ``NUM_BATCHES`` micro-batches."""
        location, num_files = self._in_several_files(name)
        return stream_files(
            self.spark, location, EXPORT_SCHEMAS[name], ceil(num_files / NUM_BATCHES)
        )

    def topic_in_batches(self, name: str) -> tuple[ArchivedTopic, int]:
        """Return a topic and the message limit that drains it in about ``NUM_BATCHES`` batches."""
        location, num_files = self._in_several_files(name)
        messages_per_file = ArchivedTopic(location).largest_file(self.spark) or 1
        return ArchivedTopic(location, messages_per_file), messages_per_file * ceil(
            num_files / NUM_BATCHES
        )

    def topic_in_arrival_order(
        self, name: str, messages_per_file: int
    ) -> ArchivedTopic:
        """Copy a topic into files of ``messages_per_file`` messages, in broker arrival order."""
        scratch_path = new_scratch_path(self.spark, name)
        return ArchivedTopic(self._location(name)).split(
            self.spark, scratch_path, messages_per_file
        )

    def _in_several_files(self, name: str) -> tuple[str, int]:
        """Return the location and file count to use for reading an export in batches.

        Batches consume whole files, so an export with too few is split into a scratch copy.
        """
        location, df = self._location(name), self[name]
        num_rows = df.count()
        num_files = len(df.inputFiles())
        if num_rows and num_files < NUM_BATCHES:
            location = new_scratch_path(self.spark, name)
            rows_per_file = ceil(
                num_rows
                / (NUM_BATCHES * self._tasks_for(self.size(name) // NUM_BATCHES))
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
            num_files = len(self._read(name, location).inputFiles())
        return location, max(1, num_files)

    def _tasks_for(self, size_bytes: int) -> int:
        """Return the task count for ``size_bytes``: up to one per core, then one per full file."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(
            1, min(num_cores, size_bytes // _TASK_BYTES), size_bytes // _FILE_BYTES
        )

    def _read(self, name: str, location: str) -> DataFrame:
        return self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(location)

    def _location(self, name: str) -> str:
        return self.folder / f"{name}.parquet"
