"""Column expressions for shipping delay, lateness, totals and amount formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, when

MONEY_DECIMALS = 4


def shipping_delay(days_real: Column, days_scheduled: Column) -> Column:
    """Return the delay in days: negative for early shipments, null if either input is null."""
    return days_real - days_scheduled


def is_late(delay: Column) -> Column:
    """Return whether the delay is positive. A null delay is treated as not late."""
    return coalesce(delay > 0, lit(False))


def zero_if_null(amount: Column) -> Column:
    """Replace null, such as the result of an empty aggregation, with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def sum_money(amount: Column | str) -> Column:
    """Sum and round to four decimals so that floating-point summation order cannot affect rankings."""
    return F.round(total(amount), MONEY_DECIMALS)


def fixed_point(number: Column) -> Column:
    """Format a number to four decimals, rounding half away from zero, with no exponent or negative zero."""
    decimal_str = number.try_cast(f"decimal(38, {MONEY_DECIMALS})").cast("string")
    overflow_fallback = when(
        number.isNotNull(), format_string(f"%.{MONEY_DECIMALS}f", number)
    )
    return coalesce(decimal_str, overflow_fallback)
