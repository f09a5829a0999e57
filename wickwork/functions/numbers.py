"""Floating-point helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 2.0**27 + 1
_EXACT_INTEGER_LIMIT = 2.0**53


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any 64-bit value."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls, computed as ``(a + b) / 2`` of its middle values."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def round_exact(value: Column, digits: int) -> Column:
    """Round a double's exact binary value, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead and round 2.675,
    which is stored as 2.67499..., to 2.68. Scaling by a power of ten can also produce a false tie;
    the multiplication's rounding error (Dekker, 1971) then determines the rounding direction.
    The result is never negative zero.
    """
    if not 0 <= digits <= 11:
        raise ValueError(f"digits must lie between 0 and 11, not {digits}")
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * _SPLITTER
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = (F.abs(scaled - F.rint(scaled)) == 0.5).cast("double")
    rounded = F.rint(scaled + is_tie * F.signum(error) * 0.5) / scale + 0.0
    # Above this magnitude a double has no excess precision to round off.
    return F.when(F.abs(rounded) < _EXACT_INTEGER_LIMIT / scale, rounded).otherwise(
        value
    )


def split_for_exact_sum(value: Column, digits: int) -> tuple[Column, Column]:
    """Split a value with ``digits`` decimal places into a decimal and a double that sum to it.

    Decimal addition is exact and order-independent. The double is zero unless the value is too large
    for a decimal, so a single outlier price cannot overflow a sum and fail the job.
    """
    fits_decimal = F.abs(value) < 10.0 ** (26 - digits)
    decimal_part = (
        F.when(fits_decimal, value).otherwise(0.0).cast(f"decimal(38,{digits})")
    )
    return decimal_part, F.when(fits_decimal, 0.0).otherwise(value)
