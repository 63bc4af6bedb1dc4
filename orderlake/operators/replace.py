"""Overwriting table partitions with corrected or recomputed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from orderlake.functions.clock import hour_columns
from orderlake.operators.interval_join import matching_pairs
from orderlake.operators.skew import lookup_join
from orderlake.schemas import INGEST_COLUMNS
from orderlake.sources.partitions import collect_partitions
from orderlake.sources.table import Table

EVENT_COLUMNS = ("event_year", "event_month", "event_day", "event_hour")


def replace_where(
    table: Table, condition: str, df: DataFrame, quarantine: Table | None = None
) -> None:
    """Replace every partition matching the SQL ``condition``, even if ``df`` has no rows for it.

    Rows that do not match the condition are never written to the table. They are appended to
    ``quarantine`` unless already present there. Without a quarantine table, they raise
    ``ValueError`` before anything is written. The operation is idempotent.
    """
    affected = table.snapshot().where(condition)
    matches_condition = expr(condition).eqNullSafe(True)
    if quarantine is not None:
        quarantined = quarantine.snapshot()
        content = struct(*quarantine.schema.names).alias("_content")
        rejected = df.where(~matches_condition).select("*", content)
        rejected = lookup_join(
            rejected,
            quarantined.read().select(content).distinct(),
            ["_content"],
            "anti",
        )
        quarantine.append(rejected, quarantined.next_batch("strays"))
    elif not df.where(~matches_condition).isEmpty():
        raise ValueError(f"some new rows do not meet the condition: {condition}")
    table.rewrite(affected, df.where(matches_condition))


def overwrite_partitions(table: Table, df: DataFrame) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    table.rewrite(table.snapshot().only(collect_partitions(df, table.partition_by)), df)


def backfill_pairs(curated: Table, orders: DataFrame, members: DataFrame) -> None:
    """Recompute the curated partitions present in ``orders``. The operation is idempotent.

    A partition whose orders have no matches ends up empty.
    """
    affected = curated.snapshot().only(collect_partitions(orders, curated.partition_by))
    curated.rewrite(affected, matching_pairs(orders, members))


def copy_by_event_hour(orders: DataFrame, location: str) -> Table:
    """Write ``orders`` partitioned by event hour, or by ingest hour where ``event_ts`` is null."""
    event_hour = hour_columns("event_ts", EVENT_COLUMNS)
    column_pairs = zip(EVENT_COLUMNS, INGEST_COLUMNS, strict=True)
    df = orders.withColumns(
        {event: coalesce(event_hour[event], ingest) for event, ingest in column_pairs}
    )
    table = Table.create(orders.sparkSession, location, df.schema, EVENT_COLUMNS)
    table.overwrite(df)
    return table
