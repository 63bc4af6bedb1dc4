"""Data corrections that apply across all stages of a lake.

Each correction derives its remaining work from the current table state, so it is idempotent
and an interrupted run can be completed by rerunning it.
"""

from collections.abc import Collection
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, translate, trim

from orderlake.operators.interval_join import matching_pairs
from orderlake.operators.latest import get_latest_per_order
from orderlake.operators.merge import ORDER_ID_KEY, cached
from orderlake.operators.skew import lookup_join
from orderlake.schemas import ENRICHED_COLUMNS, INGEST_COLUMNS
from orderlake.sources.lake import Lake
from orderlake.sources.partitions import collect_partitions


def delete_owners(spark: SparkSession, root: str, names: Collection[str]) -> None:
    """Delete the given owners' rows from all four tables, rewriting only affected partitions.

    Name matching ignores ASCII case and surrounding spaces. The rows are physically removed
    when the superseded files are expired.
    """

    def normalize_name(name: Column) -> Column:
        return translate(trim(name), ascii_uppercase, ascii_lowercase)

    should_delete = normalize_name(col("order_owner")).isin(
        *(normalize_name(lit(name)) for name in names)
    )
    for table in Lake(spark, root).stages():
        snapshot = table.snapshot()
        if partitions := collect_partitions(
            snapshot.read().where(should_delete), table.partition_by
        ):
            affected = snapshot.only(partitions)
            table.rewrite(
                affected, affected.read().where(~should_delete.eqNullSafe(True))
            )


def restate_day(
    spark: SparkSession, root: str, day: date, corrected_orders: DataFrame
) -> None:
    """Replace the raw orders of one ingest day and propagate the changes to downstream tables.

    Rows from other days in ``corrected_orders`` are ignored. A processed order may be updated,
    reverted to an older revision or deleted. Only restate days that the join and the upsert
    have already processed.
    """
    lake = Lake(spark, root)
    day_filter = concat(*INGEST_COLUMNS[:3]) == f"{day:%y%m%d}"
    lake.raw_orders.rewrite(
        lake.raw_orders.snapshot().where(day_filter), corrected_orders.where(day_filter)
    )
    pairs = matching_pairs(lake.raw_orders.read(day_filter), lake.raw_members.read())
    lake.curated.rewrite(lake.curated.snapshot().where(day_filter), pairs)

    # An order can only change if its stored row came from that day or it now appears in that day.
    snapshot = lake.processed.snapshot()
    candidates = (
        snapshot.where(day_filter).read().unionByName(lake.curated.read(day_filter))
    )
    with cached(_with_join_key(candidates).select("_id").distinct()) as ids:
        before = _filter_by_order_ids(snapshot.read(), ids)
        after = get_latest_per_order(_filter_by_order_ids(lake.curated.read(), ids))
        with cached(_symmetric_difference(before, after)) as changes:
            if partitions := collect_partitions(changes, INGEST_COLUMNS):
                affected = snapshot.only(partitions)
                deleted = changes.where(~col("is_new")).select(_row_struct())
                unchanged = lookup_join(
                    affected.read().select(_row_struct()), deleted, ["_row"], "anti"
                )
                restated = unchanged.select("_row.*").union(
                    changes.where("is_new").drop("is_new")
                )
                lake.processed.rewrite(affected, restated, sort_by=ORDER_ID_KEY)


def _with_join_key(orders: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``order_id`` in a struct."""
    return orders.withColumn("_id", struct("order_id"))


def _filter_by_order_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(_with_join_key(orders), ids, ["_id"], "semi").drop("_id")


def _row_struct() -> Column:
    return struct(*ENRICHED_COLUMNS).alias("_row")


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows found on only one side; ``is_new`` marks those from ``after``."""
    combined = before.withColumn("is_new", lit(False)).union(
        after.withColumn("is_new", lit(True))
    )
    grouped = combined.groupBy(*ENRICHED_COLUMNS).agg(
        F.min("is_new").alias("is_new"), F.max("is_new").alias("stays")
    )
    return grouped.where(col("is_new") == col("stays")).drop("stays")
