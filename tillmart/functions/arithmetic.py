"""Exact arithmetic on counts and money. Money is always decimal, never floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, avoiding the cast to double that ``/`` performs."""
    return call_function("div", dividend, lit(divisor))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def divide_money(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to the cent, half away from zero, or null if the count is not positive.

    Decimal division would first round to six places. For counts above 10,000, this double rounding can
    incorrectly round up a quotient just below a half-cent boundary.
    """
    count = count.cast("bigint")
    cents = integer_divide(
        amount * 200 + when(amount < 0, -count).otherwise(count), count * 2
    )
    return when(count > 0, cents * lit(Decimal("0.01"))).try_cast(MONEY)
