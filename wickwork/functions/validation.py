"""Validation rules for raw candles, stored as arrays in the ``candle`` column.

These expressions are cached because they are large and used by every load.
"""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.config import EPOCH_SECONDS_LIMIT
from wickwork.functions.numbers import is_finite
from wickwork.schemas import RAW_FIELDS

REJECTION_REASONS = (
    "malformed",
    "bad_arity",
    "bad_timestamp",
    "bad_price",
    "bad_volume",
    "bad_range",
)


@cache
def raw_field(name: str) -> Column:
    """Return the named field of the raw candle, or null if the array is too short."""
    return F.get("candle", RAW_FIELDS.index(name))


@cache
def usable_time() -> Column:
    """Return the candle's timestamp in epoch seconds, or null if it is out of range."""
    ts = raw_field("ts")
    return F.when((ts > 0) & (ts < EPOCH_SECONDS_LIMIT), ts)


@cache
def is_valid() -> Column:
    """Return true for a valid candle, and false or null otherwise.

    Zero volume, timestamps not aligned to the hour, and an open or close outside the high-low range
    are valid. This is a compact form of :func:`reject_reason`: it keeps generated code small enough
    for the JVM to compile when validation and enrichment share a stage.
    """
    ts, low, high, open_, close, volume = map(raw_field, RAW_FIELDS)
    return (
        (F.size("candle") == len(RAW_FIELDS))
        & (F.array_max("candle") < math.inf)
        & ((ts > 0) & (ts < EPOCH_SECONDS_LIMIT))
        & ((low > 0) & (high >= low) & (open_ > 0) & (close > 0))
        & (volume >= 0)
    )


@cache
def reject_reason() -> Column:
    """Return the first validation rule the candle fails, or null if it is valid."""
    # array_contains returns null instead of false when the value is absent and the array contains a null.
    no_nulls = F.array_contains("candle", math.inf).isNotNull()
    all_finite = (
        no_nulls & is_finite(F.array_max("candle")) & is_finite(F.array_min("candle"))
    )
    return (
        F.when(F.col("candle").isNull(), "malformed")
        .when(F.size("candle") != len(RAW_FIELDS), "bad_arity")
        .when(~all_finite, "malformed")
        .when(usable_time().isNull(), "bad_timestamp")
        .when(
            F.least(*map(raw_field, ("low", "high", "open", "close"))) <= 0, "bad_price"
        )
        .when(raw_field("volume") < 0, "bad_volume")
        .when(raw_field("high") < raw_field("low"), "bad_range")
    )
