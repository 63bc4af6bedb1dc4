"""Key expressions for sorting, bucketing and salting rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, struct, unix_micros, xxhash64

OWNER_GROUPS = 16


def asc_sort_key(*columns: Column | str) -> Column:
    """Build a composite sort key that orders by each of ``columns`` ascending, nulls last."""
    values = [col(column) if isinstance(column, str) else column for column in columns]
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def latest_first_sort_key(*tie_breakers: str) -> Column:
    """Build a sort key for ``event_ts`` descending, then ``tie_breakers`` ascending, nulls last."""
    return asc_sort_key(-unix_micros("event_ts"), *tie_breakers)


def owner_group(num_buckets: int = OWNER_GROUPS) -> Column:
    """Return the hash bucket of a row's owner, used as its partition value.

    Partitioning by owner name would create millions of tiny files, exceed the path length
    limit, and cause an empty owner to be read back as null.
    """
    return pmod(xxhash64("order_owner"), num_buckets).cast("int")


def row_location_hash() -> Column:
    """Hash a Parquet row's file path and row index.

    The hash distinguishes identical rows and is deterministic across task retries, which
    makes it a safe salt.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")
