"""Exact monetary arithmetic. Amounts use decimal types throughout and are rounded at most once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod

MONEY_TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts, casting to a fixed decimal type so that precision is the same at every aggregation level."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or amount with zero."""
    return coalesce(value, lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is null or zero.

    Spark's decimal ``avg`` and ``/`` round to an intermediate scale, so a value just below the midpoint can
    be rounded up. To avoid double rounding, the quotient is first truncated to ``scale + 1`` decimal places.
    """
    scaled = numerator * 10 ** (scale + 1)
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator).cast(
        "decimal(31,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def mean_amount(amount: Column, count: Column) -> Column:
    """Return the average amount from a total and a count, rounded to two decimal places."""
    return rounded_ratio(amount, count, 2).cast(MONEY_TOTAL_TYPE)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change to one decimal place, or null if ``previous`` is null or zero."""
    return rounded_ratio((current - previous) * 100, previous, 1).cast("decimal(26,1)")
