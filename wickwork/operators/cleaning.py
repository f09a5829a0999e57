"""Validate, deduplicate and enrich raw candles.

A *raw* DataFrame has a ``product``, a ``candle`` array in the exchange's field order, and a ``seq``
of any sortable type that gives the arrival order.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices, times
from wickwork.functions.numbers import finite_or_null, round_exact
from wickwork.functions.validation import is_valid, raw_field, reject_reason
from wickwork.operators.frames import keep_last
from wickwork.schemas import CANDLE_COLUMNS, CANDLE_KEY, RAW_FIELDS


def unpack_candles(raw_df: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the six candle fields as columns, each null if missing or not finite."""
    fields = {name: finite_or_null(raw_field(name)) for name in RAW_FIELDS}
    return raw_df.withColumns({"n_fields": F.array_size("candle"), **fields})


def validate(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the candle fields and either a rejection ``reason`` or the candle's ``timestamp``.

    With ``strict``, a malformed candle fails the job; other invalid candles are still only flagged.
    """
    reason = reject_reason()
    if strict:
        malformed_error = F.raise_error(
            F.concat(F.lit("malformed candle for "), F.col("product"))
        )
        reason = F.when(reason == "malformed", malformed_error).otherwise(reason)
    fields = {name: raw_field(name) for name in RAW_FIELDS}
    return raw_df.withColumns({**fields, "reason": reason}).withColumn(
        "timestamp", F.when(F.col("reason").isNull(), F.floor("ts"))
    )


def valid_candles(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows, replacing the ``candle`` array with its fields and a ``timestamp``."""
    return (
        raw_df.filter(is_valid())
        .withColumns({name: raw_field(name) for name in RAW_FIELDS})
        .withColumn("timestamp", F.floor("ts"))
        .drop("candle")
    )


def latest_candles(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by product and timestamp, keeping the latest by ``seq``."""
    return keep_last(
        valid_candles(raw_df.select("product", "seq", "candle")), CANDLE_KEY, "seq"
    )


def enrich(
    candles: DataFrame,
    price_digits: int = prices.PRICE_DIGITS,
    percent_digits: int = prices.PERCENT_DIGITS,
) -> DataFrame:
    """Add ``datetime`` and the three rounded price metrics.

    If the raw time ``ts`` is present, ``datetime`` keeps the fractional seconds that ``timestamp`` drops.
    """
    return candles.withColumns(
        _derived_columns("ts" in candles.columns, price_digits, percent_digits)
    )


@cache
def _derived_columns(
    has_raw_time: bool, price_digits: int, percent_digits: int
) -> dict[str, Column]:
    if has_raw_time:
        datetime = times.from_fractional_seconds(F.col("ts"))
    else:
        datetime = times.from_seconds(F.col("timestamp"))
    return {
        "datetime": datetime,
        "avg_price": round_exact(prices.average_price(), price_digits),
        "price_change": round_exact(prices.price_change(), price_digits),
        "price_change_pct": round_exact(prices.price_change_pct(), percent_digits),
    }


def clean(raw_df: DataFrame) -> DataFrame:
    """Return all valid rows, enriched and with their ``seq``. Keeps duplicates and requires no shuffle."""
    return enrich(valid_candles(raw_df)).select("seq", *CANDLE_COLUMNS)
