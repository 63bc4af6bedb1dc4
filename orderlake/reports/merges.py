"""Reports on the changes and data loss caused by merging curated rows into the processed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from orderlake.functions.numbers import sum_or_zero
from orderlake.operators.latest import get_latest_per_order
from orderlake.operators.merge import get_rows_to_insert
from orderlake.operators.skew import lookup_join
from orderlake.schemas import ENRICHED_COLUMNS, INGEST_COLUMNS
from orderlake.sources.scratch import materialize


def build_change_feed(target: DataFrame, curated: DataFrame) -> DataFrame:
    """Build a merge's change feed: inserts, plus before and after images of each changed row."""
    source = _build_merge_source(curated)
    row = struct(*ENRICHED_COLUMNS)

    def build_change(change_type: str, values: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), values.alias("row"))

    update_images = array(
        build_change("update_before", row), build_change("update_after", col("new"))
    )
    updates = (
        target.join(source.select("order_id", row.alias("new")), "order_id")
        .where(row != col("new"))
        .select(inline(update_images))
    )
    inserts = get_rows_to_insert(target, source).select(
        inline(array(build_change("insert", row)))
    )
    return updates.union(inserts).select("change_type", "row.*")


def classify_order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each order's latest row with its change type as ``outcome``.

    Both snapshots must have one row per order id.
    """

    def key_by_order_id(orders: DataFrame, alias: str) -> DataFrame:
        return orders.select(struct("order_id").alias("id"), struct("*").alias(alias))

    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    orders = key_by_order_id(before, "old").join(
        key_by_order_id(after, "new"), "id", "full"
    )
    orders = orders.select(
        coalesce("new", "old").alias("row"), outcome.alias("outcome")
    )
    return orders.select("row.*", "outcome")


def compute_partition_impact(target: DataFrame, curated: DataFrame) -> DataFrame:
    """Count each partition's rows before and after a merge, and the rows removed and added."""
    source = _build_merge_source(curated)
    partition = struct(*INGEST_COLUMNS)
    existing_rows = target.select("order_id", partition.alias("origin")).join(
        source.select("order_id", partition.alias("target")), "order_id", "left"
    )
    inserts = get_rows_to_insert(target, source).select(partition.alias("target"))
    row_movements = existing_rows.unionByName(inserts, allowMissingColumns=True)
    exploded_partitions = posexplode(array("origin", "target")).alias(
        "end", "partition"
    )
    is_origin = col("end") == 0
    return (
        row_movements.groupBy("origin", "target")
        .count()
        .select("count", "target", exploded_partitions)
        .dropna(subset="partition")
        .groupBy("partition")
        .agg(
            sum_or_zero("count", is_origin).alias("rows_before"),
            sum_or_zero("count", is_origin & col("target").isNotNull()).alias(
                "rows_out"
            ),
            sum_or_zero("count", ~is_origin).alias("rows_in"),
        )
        .select("partition.*", "rows_before", "rows_out", "rows_in")
        .withColumn("rows_after", col("rows_before") - col("rows_out") + col("rows_in"))
    )


def find_stale_overwrites(target: DataFrame, curated: DataFrame) -> DataFrame:
    """Find orders whose latest curated row is older than their latest row in ``target``."""
    target_latest = target.groupBy("order_id").agg(F.max("event_ts").alias("stored_ts"))
    incoming = curated.groupBy("order_id").agg(
        F.max("event_ts").alias("incoming_ts"),
        count("*").alias("incoming_rows"),
        F.min("commit_ts").alias("first_commit_ts"),
    )
    return target_latest.join(incoming, "order_id").where("incoming_ts < stored_ts")


def find_ambiguous_orders(curated: DataFrame) -> DataFrame:
    """Find orders whose latest rows tie on event time but conflict on tier, owner or value."""
    columns_by_alias = {
        "membership_count": "membership",
        "owner_count": "order_owner",
        "value_count": "order_value",
    }
    latest_times = curated.groupBy("order_id").agg(F.max("event_ts").alias("event_ts"))
    variants = (
        lookup_join(curated, latest_times, ["order_id", "event_ts"], "left_semi")
        .groupBy("order_id", "event_ts", *columns_by_alias.values())
        .count()
    )
    # Wrap each column in a struct so that null counts as a distinct value.
    distinct_counts = [
        count_distinct(struct(column)).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return (
        variants.groupBy("order_id", "event_ts")
        .agg(F.sum("count").alias("tied_rows"), *distinct_counts)
        .where(greatest(*columns_by_alias) > 1)
    )


def _build_merge_source(curated: DataFrame) -> DataFrame:
    return materialize(
        get_latest_per_order(curated.select(*ENRICHED_COLUMNS)), "merge-source"
    )
