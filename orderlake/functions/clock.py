"""UTC time arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    lpad,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

from orderlake.functions.numbers import floor_div
from orderlake.schemas import INGEST_COLUMNS

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by ``duration`` of elapsed time, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the Unix epoch and ``ts``."""
    return floor_div(unix_micros(ts), to_micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Round ``ts`` down to the start of its period of length ``duration``."""
    return timestamp_micros(period_index(ts, duration) * to_micros(duration))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def hour_columns(
    ts: Column | str, names: Sequence[str] = INGEST_COLUMNS
) -> dict[str, Column]:
    """Map ``names`` to the UTC year, month, day and hour of ``ts`` as two-digit strings."""
    date = utc_date(ts)
    parts = (
        year(date) % 100,
        month(date),
        dayofmonth(date),
        pmod(period_index(ts, HOUR), 24),
    )
    return {
        name: lpad(part.cast("string"), 2, "0")
        for name, part in zip(names, parts, strict=True)
    }
