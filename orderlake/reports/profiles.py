"""Data quality metrics and distinct counts for the order tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    octet_length,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from orderlake.functions.numbers import sum_or_zero
from orderlake.schemas import INGEST_COLUMNS

# Width of the owner column in the downstream warehouse that reads the processed table.
WAREHOUSE_OWNER_MAX_BYTES = 20
# A sketch retains about 2**14 hashes: exact up to that cardinality, 0.8% standard error above it.
_SKETCH_LOG_SIZE = 14


def compute_quality_metrics(orders: DataFrame) -> DataFrame:
    """Return one row counting null fields, duplicate rows and ids, and oversized owner names."""
    null_checks = {
        "null_ids": isnull("order_id"),
        "null_owners": isnull("order_owner"),
        "null_values": isnull("order_value"),
        "null_times": isnull("event_ts"),
    }
    is_owner_too_long = octet_length("order_owner") > WAREHOUSE_OWNER_MAX_BYTES
    distinct_rows = orders.groupBy(*orders.drop("commit_ts").columns).count()
    metrics = {
        "row_count": F.sum("count"),
        **{
            name: sum_or_zero("count", is_null) for name, is_null in null_checks.items()
        },
        "repeated_rows": F.sum(col("count") - 1),
        "repeated_ids": (col("order_id").isNotNull() & (F.sum("count") > 1)).cast(
            "int"
        ),
        "wide_owners": sum_or_zero("count", is_owner_too_long),
    }
    metrics_by_id = distinct_rows.groupBy("order_id").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return metrics_by_id.agg(
        *(sum_or_zero(name).alias(name) for name in metrics),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def build_hourly_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and bounded-size sketches of distinct ids and owners per ingest hour.

    Theta sketches are used because their union depends only on the set of values, whereas a
    HyperLogLog estimate can vary with merge order.
    """
    # Sketches ignore empty strings, so add a prefix to count the empty owner name too.
    prefixed_owner = concat(lit(":"), "order_owner")
    return orders.groupBy(*INGEST_COLUMNS).agg(
        count("*").alias("row_count"),
        theta_sketch_agg("order_id", _SKETCH_LOG_SIZE).alias("order_sketch"),
        theta_sketch_agg(prefixed_owner, _SKETCH_LOG_SIZE).alias("owner_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and owners per ingest day and overall ('all').

    ``sketches`` is the output of :func:`build_hourly_sketches`.
    """

    def estimate_cardinality(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_LOG_SIZE))

    metrics = [
        sum_or_zero("row_count").alias("row_count"),
        estimate_cardinality("order_sketch").alias("approx_orders"),
        estimate_cardinality("owner_sketch").alias("approx_owners"),
    ]
    ingest_date = concat_ws("-", "ingest_year", "ingest_month", "ingest_day")
    daily_counts = sketches.groupBy(ingest_date.alias("period_name")).agg(*metrics)
    return daily_counts.union(sketches.agg(lit("all"), *metrics))
