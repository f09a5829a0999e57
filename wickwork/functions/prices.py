"""Unrounded per-candle metrics derived from the ``open``, ``high``, ``low`` and ``close`` columns.

Operand order must be preserved because floating-point addition is not associative.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null

PRICE_DIGITS = 2
PERCENT_DIGITS = 4


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from ``before`` to ``after``, or 0 if ``before`` is zero."""
    return F.when(before == 0, 0.0).otherwise(((after - before) / before) * 100)


def average_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("open") + F.col("close")) / 4


def price_change() -> Column:
    return F.col("close") - F.col("open")


def price_change_pct() -> Column:
    return percent_change(F.col("open"), F.col("close"))


def simple_return() -> Column:
    return price_change() / F.col("open")


def log_return() -> Column:
    return _log_ratio("close", "open")


def log_range() -> Column:
    return _log_ratio("high", "low")


@cache
def _log_ratio(top: str, bottom: str) -> Column:
    """Return ``log(top / bottom)``, falling back to a difference of logs.

    Dividing first is more precise, but the ratio of extreme prices may overflow or underflow a double.
    """
    return F.coalesce(
        finite_or_null(F.log(F.col(top) / F.col(bottom))), F.log(top) - F.log(bottom)
    )


def spread() -> Column:
    return F.col("high") - F.col("low")


def mid_price() -> Column:
    return (F.col("high") + F.col("low")) / 2


def spread_pct() -> Column:
    """Return the high-low spread as a percentage of the mid price, a measure of volatility."""
    return F.try_divide(spread(), mid_price()) * 100
