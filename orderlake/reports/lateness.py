"""Reports on late-arriving data in the raw tables, used to choose streaming watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
)

from orderlake.functions.clock import (
    HOUR,
    MILLISECOND,
    to_micros,
    period_index,
    utc_date,
)
from orderlake.functions.numbers import floor_div
from orderlake.operators.timeline import max_before, scan
from orderlake.sources.scratch import materialize

# The rank error of a percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000


def count_late_rows(df: DataFrame, allowed_lateness_hours: Sequence[int]) -> DataFrame:
    """Count late rows for each allowed lateness.

    A row is late if it lags the maximum event time of earlier commits by at least that long.
    """
    event_times = df.select("commit_ts", unix_micros("event_ts").alias("time")).dropna()
    commits = scan(
        event_times.groupBy("commit_ts").agg(F.max("time").alias("newest")),
        [],
        col("commit_ts"),
        period_index("commit_ts", HOUR),
        front=max_before(col("newest")),
    )
    lag_micros = col("front") - col("time")
    late_counts = [
        struct(
            lit(hours).alias("allowed_hours"),
            count("*").alias("timed_rows"),
            count_if(lag_micros >= to_micros(hours * HOUR)).alias("late_rows"),
        )
        for hours in allowed_lateness_hours
    ]
    # Materialize the commits so Spark sees their small size and joins without shuffling the events.
    joined = event_times.join(materialize(commits, "commit-fronts"), "commit_ts")
    return joined.agg(array(*late_counts).alias("losses")).select(inline("losses"))


def estimate_delay_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the event-to-commit delay in milliseconds, per commit date."""
    delay_ms = floor_div(
        unix_micros("commit_ts") - unix_micros("event_ts"), to_micros(MILLISECOND)
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        df.dropna(subset="event_ts")
        .groupBy(utc_date("commit_ts").alias("commit_date"))
        .agg(
            count("*").alias("timed_rows"),
            lit(list(percentiles)).alias("percentile_no"),
            percentile_approx(delay_ms, quantiles, _PERCENTILE_ACCURACY).alias(
                "delay_ms"
            ),
        )
    )
    return daily_stats.select(
        "commit_date", "timed_rows", inline(arrays_zip("percentile_no", "delay_ms"))
    ).select("commit_date", "percentile_no", "timed_rows", "delay_ms")
