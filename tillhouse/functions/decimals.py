"""Decimal arithmetic for money. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"
_OPERAND_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Return `value`, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate `amount` into an exact sum, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the exact quotient rounded to `scale` decimals, or null if the denominator is null or 0.

    Spark's decimal division first rounds to its own scale, which can cause double-rounding errors.
    Integer division avoids this by truncating the quotient to `scale` + 1 decimals instead.
    """
    scale_factor = 10 ** (scale + 1)
    divisor = F.when(denominator != 0, denominator.cast(_OPERAND_TYPE))
    scaled_quotient = F.call_function(
        "div", numerator.cast(_OPERAND_TYPE) * scale_factor, divisor
    )
    return (
        scaled_quotient.cast("decimal(19,0)") * F.lit(Decimal(1) / scale_factor)
    ).cast(f"decimal(22,{scale})")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an exact percentage of `total`, rounded to 2 decimals."""
    return ratio(part * 100, total)
