"""Aggregate trades into candles and resample candles to coarser granularities."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.config import MICROS_PER_SECOND
from wickwork.functions import times
from wickwork.functions.numbers import floor_div, floor_to, is_finite
from wickwork.operators.frames import alias_columns
from wickwork.schemas import CANDLE_KEY

PARTIAL_CANDLES_SCHEMA = """
    product string, timestamp bigint,
    first struct<micros: bigint, trade_id: bigint, price: double>,
    last struct<micros: bigint, trade_id: bigint, price: double>,
    high double, low double, volume double, n_trades bigint
"""


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null time and a finite, positive price and quantity; add the time as ``micros``."""
    price = F.col("price")
    quantity = F.col("quantity")
    has_valid_amounts = (
        is_finite(price) & (price > 0) & is_finite(quantity) & (quantity > 0)
    )
    valid_trades = trades.filter(F.col("traded_at").isNotNull() & has_valid_amounts)
    return valid_trades.withColumn("micros", times.to_micros(F.col("traded_at")))


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Return distinct valid trades. Redeliveries are exact duplicates, so they collapse before the shuffle."""
    columns = ("trade_id", "product", "micros", "price", "quantity")
    return filter_valid_trades(trades).select(*columns).distinct()


def trade_bucket(granularity: int) -> Column:
    """Return the start, in epoch seconds, of the candle that a trade belongs to."""
    return floor_div(F.col("micros"), granularity * MICROS_PER_SECOND) * granularity


def trades_to_partials(trades: DataFrame, granularity: int) -> DataFrame:
    """Convert each deduplicated trade to a partial candle that records its open and close times."""
    tick = F.struct("micros", "trade_id", "price")
    return trades.select(
        "product",
        *alias_columns(
            timestamp=trade_bucket(granularity),
            first=tick,
            last=tick,
            high=F.col("price"),
            low=F.col("price"),
            volume=F.col("quantity"),
            n_trades=F.lit(1).cast("long"),
        ),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial candles by key. Merging partials of distinct trades is associative and commutative."""
    return partials.groupBy(*CANDLE_KEY).agg(
        *alias_columns(
            first=F.min("first"),
            last=F.max("last"),
            high=F.max("high"),
            low=F.min("low"),
            volume=F.sum("volume"),
            n_trades=F.sum("n_trades"),
        )
    )


def finalize_partials(partials: DataFrame) -> DataFrame:
    open_price, close_price = alias_columns(
        open=F.col("first.price"), close=F.col("last.price")
    )
    return partials.select(
        *CANDLE_KEY, open_price, "high", "low", close_price, "volume", "n_trades"
    )


def candles_from_trades(trades: DataFrame, granularity: int) -> DataFrame:
    """Aggregate trades into candles of ``granularity`` seconds, breaking timestamp ties by trade ID."""
    return finalize_partials(
        merge_partials(trades_to_partials(deduplicate_trades(trades), granularity))
    )


def candles_at_granularities(
    trades: DataFrame, granularities: Sequence[int]
) -> DataFrame:
    """Build candles at several granularities, aggregating trades once at their greatest common divisor."""
    base_candles = candles_from_trades(trades, math.gcd(*granularities))
    return resample(base_candles, granularities, n_trades=F.sum("n_trades"))


def ohlcv_aggregates(order_by: str = "timestamp") -> list[Column]:
    """Return the open, high, low, close and volume aggregates that combine a group of candles into one."""
    return alias_columns(
        open=F.min_by("open", order_by),
        high=F.max("high"),
        low=F.min("low"),
        close=F.max_by("close", order_by),
        volume=F.sum("volume"),
    )


def resample(
    candles: DataFrame, granularities: Sequence[int], **extra_aggs: Column
) -> DataFrame:
    """Resample candles to each granularity, adding any ``extra_aggs``. Incomplete candles are kept."""
    return (
        candles.withColumnRenamed("timestamp", "_time")
        .withColumn("granularity", F.explode(F.lit(sorted(set(granularities)))))
        .withColumn("timestamp", floor_to(F.col("_time"), F.col("granularity")))
        .groupBy("granularity", *CANDLE_KEY)
        .agg(*ohlcv_aggregates("_time"), *alias_columns(**extra_aggs))
    )


def daily_candles(candles: DataFrame) -> DataFrame:
    """Aggregate to one candle per product and UTC ``day``, with a count of the source candles."""
    day = times.day_of(F.col("timestamp")).alias("day")
    return candles.groupBy("product", day).agg(
        *ohlcv_aggregates(), F.count("*").alias("n_candles")
    )
