"""Business date and clock helpers. Jobs take their as-of date as a parameter, so any day can be rerun."""

from datetime import UTC, date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAILY_RUN_TIME = time(3, 0, tzinfo=UTC)


def scheduled_time(run_date: date) -> datetime:
    """Return the scheduled start time of the daily run for `run_date`."""
    return datetime.combine(run_date, DAILY_RUN_TIME)


def wall_clock() -> datetime:
    """Return the current UTC time, used only to timestamp rows and log entries."""
    return datetime.now(UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime.

    Timestamps are collected from Spark as microseconds to avoid local time zone conversion.
    """
    return EPOCH + timedelta(microseconds=micros)


# Default reporting date for jobs when the caller does not specify one.
AS_OF = date(2025, 6, 18)
NOW = scheduled_time(AS_OF)
