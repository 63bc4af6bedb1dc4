"""Exact integer arithmetic. Spark's ``/`` uses doubles, which have only 53 bits of precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Return the floor of ``value / divisor``. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: int) -> Column:
    """Return the ceiling of ``value / divisor``. The divisor must be positive."""
    return floor_div(value + (divisor - 1), divisor)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
