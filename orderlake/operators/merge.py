"""Merging new rows into stored tables, rewriting only the partitions that change."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from orderlake.operators.latest import get_latest_per_order
from orderlake.operators.skew import lookup_join
from orderlake.session import use_tuning_conf
from orderlake.sources.partitions import Partition, collect_partitions
from orderlake.sources.table import Batch, Snapshot, Table

# Sort key for the rows in merged files.
ORDER_ID_KEY = ("order_id",)
_NUM_ID_RANGES = 16

# (stored rows, new rows) -> merged rows
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# (table snapshot, new rows) -> partitions that the new rows may affect
PartitionSelector = Callable[[Snapshot, DataFrame], set[Partition]]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    with use_tuning_conf(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def own_partitions(stored: Snapshot, rows: DataFrame) -> set[Partition]:
    """Return the partitions ``rows`` affect in a table whose key determines the partition."""
    return collect_partitions(rows, stored.table.partition_by)


def merge_into(
    table: Table,
    rows: DataFrame,
    merge_fn: MergeFunction,
    select_partitions: PartitionSelector = own_partitions,
    batch: Batch | None = None,
) -> None:
    """Atomically merge ``rows`` into the partitions returned by ``select_partitions``."""
    stored = table.snapshot()
    if stored.has(batch):
        return
    if not (table.partition_by and stored.folders):
        table.rewrite(stored, merge_fn(stored.read(), rows), batch)
        return
    with cached(rows):
        if partitions := select_partitions(stored, rows):
            affected = stored.only(partitions)
            table.rewrite(affected, merge_fn(affected.read(), rows), batch)


def build_id_range_filter(rows: DataFrame) -> Column:
    """Build a filter of a few ``order_id`` ranges covering ``rows``, which should be cached.

    Parquet scans skip row groups and pages outside these ranges, so looking up a small batch in
    files sorted by id reads little data.
    """
    order_id = col("order_id")
    min_id, max_id = rows.agg(F.min(order_id), F.max(order_id)).first()
    if min_id is None:
        return lit(False)
    id_bucket = shiftright(order_id, ((max_id - min_id) // _NUM_ID_RANGES).bit_length())
    ranges = (
        rows.where(order_id.isNotNull())
        .groupBy(id_bucket)
        .agg(F.min(order_id), F.max(order_id))
    )
    return reduce(
        or_, (order_id.between(lower, upper) for _, lower, upper in ranges.collect())
    )


def upserted(stored: DataFrame, source: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Return ``stored`` after upserting ``source``, which must have one row per ``order_id``.

    ``matched_ids`` holds the ids present in both. A source row overwrites all columns of every
    stored row with its id, regardless of timestamps, or is inserted if there is no match. As in
    SQL's MERGE, a null id never matches.
    """
    row = struct(*stored.columns)
    updates = source.select("order_id", row.alias("_new"))
    updated_target = (
        lookup_join(stored, updates, ["order_id"], "left")
        .select(coalesce("_new", row).alias("_row"))
        .select("_row.*")
    )
    return updated_target.unionByName(source.join(matched_ids, "order_id", "left_anti"))


def find_matched_ids(
    stored: DataFrame, source: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct ids and ``extra_columns`` of stored rows whose id is in ``source``."""
    matched_rows = lookup_join(stored, source, ["order_id"], "left_semi")
    return matched_rows.select("order_id", *extra_columns).distinct()


def get_rows_to_insert(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source rows that an upsert would insert."""
    return source.join(find_matched_ids(stored, source), "order_id", "left_anti")


def upsert_orders(table: Table, curated: DataFrame, batch: Batch | None = None) -> None:
    """Upsert the latest curated row of each order. The last write wins, even with older rows."""
    _merge_orders(table, curated, upserted, batch)


def merge_latest_orders(
    table: Table, curated: DataFrame, batch: Batch | None = None
) -> None:
    """Merge curated rows, keeping the latest row per order across stored and new rows."""
    _merge_orders(
        table,
        curated,
        lambda stored, source, _: get_latest_per_order(stored.unionByName(source)),
        batch,
    )


def _merge_orders(
    table: Table,
    curated: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    batch: Batch | None,
) -> None:
    """Rewrite the partitions that receive the new orders or already contain their ids.

    From other partitions, only ``order_id`` is read, and only around the batch's id ranges.
    """
    stored = table.snapshot()
    partition_columns = table.partition_by
    source = get_latest_per_order(curated.select(*table.schema.names))
    if stored.has(batch) or not stored.folders:
        table.rewrite(stored, source, batch, ORDER_ID_KEY)
        return
    with cached(source):
        candidates = stored.read().where(build_id_range_filter(source))
        with cached(
            find_matched_ids(candidates, source, *partition_columns)
        ) as matched_ids:
            partition_values = matched_ids.select(*partition_columns).union(
                source.select(*partition_columns)
            )
            if partitions := collect_partitions(partition_values, partition_columns):
                affected = stored.only(partitions)
                table.rewrite(
                    affected,
                    merge_fn(affected.read(), source, matched_ids),
                    batch,
                    ORDER_ID_KEY,
                )
