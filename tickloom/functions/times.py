"""Timestamp arithmetic on epoch offsets, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000
_YEAR_10000_MS = 253_402_300_800_000


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds, rounded down, to a timestamp; null outside the years 1970 to 9999."""
    return F.when(
        (epoch_ms >= 0) & (epoch_ms < _YEAR_10000_MS),
        F.timestamp_millis(F.floor(epoch_ms)),
    )


def interval_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to an interval of the given length, aligned to the Unix epoch (UTC midnight)."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * _MICROS_PER_SECOND)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * _MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_SECOND
