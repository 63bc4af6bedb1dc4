"""Look back and ahead along each key's rows without giving a whole key to one task.

A plain window sorts all rows of a key in one task, which stalls on an owner or order that
holds a third of the table. :func:`scan` cuts such keys into slices and runs the window inside
each. A second window, over one summary row per slice, supplies what the other slices contribute.
Ordinary keys stay whole and cost no more than in a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from orderlake.functions.clock import MINUTE, period_index
from orderlake.operators.skew import HotKeys
from orderlake.sources.scratch import materialize


class WindowMeasure(NamedTuple):
    """A window computation that can be put together from slices."""

    value: Column
    # The computation; it runs over the rows of a slice, and over the summaries of a key.
    over: Callable[[Column, WindowSpec], Column]
    # A slice's summary, from the value and the sort key.
    summary: Callable[[Column, Column], Column]
    # The answer, from that within the row's slice and that of the other slices.
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> WindowMeasure:
    """A struct of ``columns`` in the row before; null in a key's first row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """A struct of ``columns`` in the row after; null in a key's last row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def sum_before(value: Column) -> WindowMeasure:
    """The sum of a non-null ``value`` over all earlier rows; 0 if there are none."""
    return WindowMeasure(value, _sum_before, lambda v, _: F.sum(v), _add_carry)


def sum_after(value: Column) -> WindowMeasure:
    """The sum of a non-null ``value`` over all later rows; 0 if there are none."""
    return WindowMeasure(value, _sum_after, lambda v, _: F.sum(v), _add_carry)


def max_before(value: Column) -> WindowMeasure:
    """The greatest ``value`` in all earlier rows; null if there is none."""
    return WindowMeasure(
        value,
        lambda v, w: F.max(v).over(_preceding_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    slice_no: Column,
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, taking each key's rows in ``order``.

    ``order`` is unique within a key, and ``slice_no`` never falls along it. Keys and slice
    numbers are not null. Only the ``hot`` keys are sliced, or all if that is not given.
    """
    if hot is not None and not hot.lanes:
        return _apply_measures(rows, Window.partitionBy(*keys).orderBy(order), measures)

    cell = [*keys, "_slice"]
    is_sliced = lit(True) if hot is None else hot.is_hot()
    sliced = rows.withColumn("_slice", when(is_sliced, slice_no))
    summaries = (
        sliced.where(is_sliced)
        .groupBy(*cell)
        .agg(*(m.summary(m.value, order).alias(name) for name, m in measures.items()))
    )
    across = Window.partitionBy(*keys).orderBy("_slice")
    carried = summaries.select(
        *cell,
        *(m.over(col(name), across).alias(f"_{name}") for name, m in measures.items()),
    )
    local = _apply_measures(sliced, Window.partitionBy(*cell).orderBy(order), measures)
    return local.join(carried, cell, "left").select(
        *rows.columns,
        *(
            m.combine(col(name), col(f"_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def scan_by_event_time(
    rows: DataFrame, hot: HotKeys, **measures: WindowMeasure
) -> DataFrame:
    """:func:`scan` each value of ``hot.column`` by ``event_ts``; it has one row per instant."""
    return scan(
        rows, [hot.column], col("event_ts"), time_slice("event_ts"), hot, **measures
    )


def materialize_if_skewed(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """The result of one scan, ready for another, which reads its input twice if keys are hot."""
    return materialize(rows, "scan") if hot.lanes else rows


def time_slice(ts: Column | str) -> Column:
    """The minute of ``ts``. Its instants bound a slice, and the calendar bounds the slices."""
    return period_index(ts, MINUTE)


def _apply_measures(
    rows: DataFrame, window: WindowSpec, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    return rows.withColumns(
        {name: m.over(m.value, window) for name, m in measures.items()}
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_frame(window)), lit(0))


def _sum_after(value: Column, window: WindowSpec) -> Column:
    # A frame that runs to the end would be summed anew for every row.
    whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(whole) - F.sum(value).over(so_far)


def _add_carry(within: Column, carried: Column) -> Column:
    return within + coalesce(carried, lit(0))
