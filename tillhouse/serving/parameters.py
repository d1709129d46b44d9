"""Range validation for query parameters."""

from datetime import date, timedelta

MAX_DAYS = 365


def validate_range(name: str, value: int, max_value: int) -> int:
    """Return `value` if it is between 1 and `max_value`, inclusive; otherwise raise `ValueError`."""
    if not 1 <= value <= max_value:
        raise ValueError(f"{name} must be from 1 to {max_value}, not {value}")
    return value


def window_start(as_of: date, days: int) -> date:
    """Return the start date of the lookback window, `days` days before `as_of`."""
    return as_of - timedelta(validate_range("days", days, MAX_DAYS))
