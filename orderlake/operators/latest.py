"""Selecting the latest row per key, with deterministic tie-breaking on column values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from orderlake.schemas import INGEST_COLUMNS, MEMBER_COLUMNS

ORDER_TIE_BREAKS = ("membership", "order_owner", "order_value", *INGEST_COLUMNS)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *tie_breaks: str
) -> DataFrame:
    """Return each key's first row by descending ``event_ts``, then ascending ``tie_breaks``.

    Nulls sort last, and null keys are grouped like any other value. Spark also applies the row
    number filter before the shuffle, so a hot key sends only one row per task to its window.
    """
    sort_order = desc_nulls_last("event_ts"), *map(asc_nulls_last, tie_breaks)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def get_latest_per_order(orders: DataFrame) -> DataFrame:
    """Return the latest row per ``order_id``, using whichever tie-break columns are present."""
    tie_breaks = [name for name in ORDER_TIE_BREAKS if name in orders.columns]
    return get_latest_per_key(orders, ["order_id"], *tie_breaks)


def current_memberships(members: DataFrame) -> DataFrame:
    """Return the latest membership event for each owner, even if its tier is null."""
    return get_latest_per_key(
        filter_joinable_rows(members).select(*MEMBER_COLUMNS),
        ["order_owner"],
        "membership",
    )


def deduplicate_member_events(members: DataFrame) -> DataFrame:
    """Keep one event per owner and timestamp: the one whose tier name sorts first, nulls last."""
    events = filter_joinable_rows(members).groupBy("order_owner", "event_ts")
    return events.agg(F.min("membership").alias("membership"))


def get_order_revisions(orders: DataFrame) -> DataFrame:
    """Return the minimum value per order id and timestamp, ignoring rows where any is null."""
    complete = orders.dropna(subset=["order_id", "order_value", "event_ts"])
    return complete.groupBy("order_id", "event_ts").agg(
        F.min("order_value").alias("order_value")
    )


def has_owner_and_timestamp() -> Column:
    """Check that a row has a non-null owner and timestamp, which it needs to match in a join."""
    return col("order_owner").isNotNull() & col("event_ts").isNotNull()


def filter_joinable_rows(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null owner and timestamp."""
    return df.where(has_owner_and_timestamp())
