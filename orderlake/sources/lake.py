"""Lakehouse tables and streaming checkpoints under a single storage root."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import (
    ENRICHED_ORDER_SCHEMA,
    INGEST_COLUMNS,
    RAW_MEMBER_SCHEMA,
    RAW_ORDER_SCHEMA,
)
from orderlake.sources.table import Table, TableSpec


class Lake:
    """Access to the tables and checkpoints under ``root``. Tables are created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @cached_property
    def raw_orders(self) -> Table:
        """One row per order message, partitioned by ingestion hour."""
        return self.table(TableSpec("raw/order", RAW_ORDER_SCHEMA, INGEST_COLUMNS))

    @cached_property
    def raw_members(self) -> Table:
        """One row per membership message, partitioned by owner group."""
        return self.table(TableSpec("raw/member", RAW_MEMBER_SCHEMA, ("owner_group",)))

    @cached_property
    def curated(self) -> Table:
        """One row per order and matching membership event."""
        return self.table(TableSpec("curated", ENRICHED_ORDER_SCHEMA, INGEST_COLUMNS))

    @cached_property
    def processed(self) -> Table:
        """The latest curated row for each order."""
        return self.table(TableSpec("processed", ENRICHED_ORDER_SCHEMA, INGEST_COLUMNS))

    def stages(self) -> list[Table]:
        """Return the four tables in pipeline order."""
        return [self.raw_orders, self.raw_members, self.curated, self.processed]

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, creating it if needed."""
        return Table.create(
            self.spark, f"{self.root}/{spec.name}", spec.schema, spec.partition_by
        )

    def save(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        table = self.table(TableSpec(name, df.schema, partition_by))
        table.overwrite(df)
        return table.read()

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"
