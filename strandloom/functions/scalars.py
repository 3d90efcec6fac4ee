"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_DOUBLE_BITS = 53


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def unit_hash(column: str) -> Column:
    """Hash a value to a deterministic pseudorandom number in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(column), 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
    )


def collect_sorted_list(column: str | Column) -> Column:
    """Collect a group's non-null values into an array sorted in ascending order."""
    return F.sort_array(F.collect_list(column))


def prevent_inlining(column: Column) -> Column:
    """Prevent re-evaluation of an expensive expression. Use only as a top-level output column.

    The optimizer inlines a projected expression into downstream filters and lambdas, where it is
    evaluated again. It cannot inline the output of a generator.
    """
    return F.explode(F.array(column))
