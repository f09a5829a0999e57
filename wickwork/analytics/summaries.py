"""Aggregations by calendar period, and the distribution of activity across products."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions import prices, times
from wickwork.functions.numbers import split_for_exact_sum
from wickwork.operators.bars import daily_candles
from wickwork.operators.frames import alias_columns


def returns_by_month(candles: DataFrame) -> DataFrame:
    """Compute summed percent change, compounded growth and open-to-close return per product and month."""
    decimal_part, overflow_part = split_for_exact_sum(
        F.col("price_change_pct"), prices.PERCENT_DIGITS
    )
    first_open = F.min_by("open", "timestamp")
    last_close = F.max_by("close", "timestamp")
    month = F.trunc(times.day_of(F.col("timestamp")), "month").alias("month")
    return candles.groupBy("product", month).agg(
        *alias_columns(
            n_candles=F.count("*"),
            summed_change=F.sum(decimal_part).cast("double") + F.sum(overflow_part),
            growth=F.product(F.col("close") / F.col("open")),
            return_pct=prices.percent_change(first_open, last_close),
        )
    )


def volatility_by_day(candles: DataFrame) -> DataFrame:
    """Compute spreads, realized volatility and Parkinson range volatility per product and day."""
    log_return = prices.log_return()
    log_range = prices.log_range()
    return candles.groupBy(
        "product", times.day_of(F.col("timestamp")).alias("day")
    ).agg(
        *alias_columns(
            n_candles=F.count("*"),
            mean_spread_pct=F.avg(prices.spread_pct()),
            max_spread_pct=F.max(prices.spread_pct()),
            realized_volatility=F.sqrt(F.sum(log_return * log_return)),
            range_volatility=F.sqrt(F.sum(log_range * log_range) / (4 * math.log(2))),
        )
    )


def top_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task shuffles only its local ``top_n`` per group."""
    change = F.col("change_pct")
    rank_window = Window.partitionBy("day", "direction").orderBy(
        F.abs(change).desc(), "product"
    )
    return (
        daily_candles(candles)
        .withColumn("change_pct", prices.price_change_pct())
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "gain").otherwise("loss"))
        .select(
            "day",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "product",
            change,
        )
        .filter(F.col("place") <= top_n)
    )


def seasonality(candles: DataFrame) -> DataFrame:
    """Compute each product's mean volume and spread by hour of day, for weekdays and weekends."""
    timestamp = F.col("timestamp")
    volume = F.col("volume")
    n = F.col("n_candles")
    time_keys = alias_columns(
        weekend=times.is_weekend(timestamp), hour_of_day=times.hour_of_day(timestamp)
    )
    product_window = Window.partitionBy("product")
    overall_mean = F.sum(volume).over(product_window) / F.sum(n).over(product_window)
    volume_metrics = alias_columns(
        mean_volume=volume / n, relative_volume=F.try_divide(volume / n, overall_mean)
    )
    return (
        candles.groupBy("product", *time_keys)
        .agg(
            *alias_columns(
                n_candles=F.count("*"),
                volume=F.sum(volume),
                mean_spread_pct=F.avg(prices.spread_pct()),
            )
        )
        .select(
            "product", "weekend", "hour_of_day", n, *volume_metrics, "mean_spread_pct"
        )
    )


def spread_quantiles(candles: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate spread quantiles per product and market-wide, with a relative rank error of ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "spread_pct", list(quantiles.values()), accuracy
    )
    estimates = (
        approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    scope = F.when(F.grouping("product") == 1, "market").otherwise("product")
    return (
        candles.select("product", prices.spread_pct().alias("spread_pct"))
        .rollup("product")
        .agg(*alias_columns(scope=scope, n_candles=F.count("*")), *estimates)
        .fillna({"product": ""})
        .select("scope", "product", "n_candles", *quantiles)
    )


def busiest_products(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all products with at least ``min_share`` of a day's trade messages, and none below half that.

    Uses a fixed-size frequent-items sketch instead of exact per-product counts. Its error is less
    than a tenth of ``min_share``, and the cutoff is halfway between the two bounds.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("product"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        trades.groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(*alias_columns(frequent=top_k, day_rows=F.count("*")))
        .select(
            "day", F.inline("frequent").alias("product", "estimated_rows"), "day_rows"
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
    )
