"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.decimals import ratio

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the `bucket_micros`-wide time bucket containing `timestamp`, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(bucket_micros)), F.lit(bucket_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_since(timestamp: Column | str, now: datetime) -> Column:
    """Return the microseconds from `timestamp` to `now`."""
    return elapsed(timestamp, F.lit(now))


def micros_to_hours(micros: Column) -> Column:
    """Convert microseconds to hours, rounded to 1 decimal."""
    return ratio(micros, F.lit(HOUR), scale=1)
