"""As-of join: enrich each row with the state of its key at the row's event time."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake.functions.numbers import ceil_div
from orderlake.operators.skew import HotKeys
from orderlake.operators.timeline import time_slice
from orderlake.sources.scratch import materialize

# An aggregate function that can merge its own partial results, such as sum, min or max.
Aggregator = Callable[[str], Column]

_MIN_SLICE_ID = -(1 << 62)


def asof_join(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    **aggs: Aggregator
) -> DataFrame:
    """Add each column in ``aggs``, aggregated over the key's ``changes`` as of ``event_ts``.

    ``changes`` must have a non-null ``event_ts`` and at most a few rows per key and timestamp.
    Key matching is null-safe. Every input row is returned exactly once, with null aggregates if its
    timestamp is null or precedes its key's first change.

    Rows and changes are unioned, shuffled once and sorted together, which avoids join fan-out.
    """
    probe_rows = rows.withColumn("_asks", lit(True))
    changes = changes.select(*keys, "event_ts", *aggs)
    timeline = probe_rows.unionByName(changes, allowMissingColumns=True)
    if hot.lanes:
        timeline = _split_hot_keys(timeline, keys, hot, aggs)
        keys = [*keys, "_slice", "_lane"]
    # Nulls sort first, so a slice starts with its initial state and changes precede rows on ties.
    window = (
        Window.partitionBy(*keys)
        .orderBy("event_ts", "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    enriched = timeline.withColumns(
        {name: agg(name).over(window) for name, agg in aggs.items()}
    )
    return enriched.where("_asks").select(*rows.columns, *aggs)


def _split_hot_keys(
    timeline: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    aggs: Mapping[str, Aggregator],
) -> DataFrame:
    """Split hot keys into partitions that can be processed independently.

    Each time ``_slice`` starts with an initial state row that aggregates all earlier changes.
    Slices that are still too large, for example from a burst of duplicates, are salted: their rows
    are distributed over several ``_lane`` values and their changes are replicated to each one.
    """
    slice_keys = [*keys, "_slice"]
    slice_id = coalesce(time_slice("event_ts"), lit(_MIN_SLICE_ID))
    sliced = timeline.withColumn("_slice", when(hot.is_hot(), slice_id))
    agg_exprs = [
        count("_asks").alias("_rows"),
        *(agg(c).alias(c) for c, agg in aggs.items()),
    ]
    summaries = materialize(
        sliced.where(hot.is_hot()).groupBy(*slice_keys).agg(*agg_exprs), "hot-slices"
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = summaries.select(
        *slice_keys, *(agg(c).over(preceding).alias(c) for c, agg in aggs.items())
    )

    # Safe to broadcast: as with hot keys, there are at most a few such slices per shuffle task.
    oversized_slices = (
        summaries.where(col("_rows") > hot.task_rows)
        .groupBy(xxhash64(*slice_keys).alias("_cell"))
        .agg(ceil_div(F.max("_rows"), hot.task_rows).alias("_lanes"))
    )
    num_salts = coalesce("_lanes", lit(1))
    # Salting with the input partition id spreads even identical rows and, unlike a random salt,
    # is deterministic across task retries.
    salt = pmod(xxhash64("event_ts") % num_salts + spark_partition_id(), num_salts)
    salts = when(col("_asks"), array(salt)).otherwise(sequence(lit(0), num_salts - 1))
    return (
        sliced.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_cell", xxhash64(*slice_keys))
        .join(broadcast(oversized_slices), "_cell", "left")
        .withColumn("_lane", explode(salts))
    )
