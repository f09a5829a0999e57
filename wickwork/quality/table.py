"""Data quality checks on stored candles, for issues that row-level validation cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.config import USD, HOUR
from wickwork.functions import prices
from wickwork.functions.numbers import floor_div
from wickwork.operators import bars
from wickwork.operators.frames import (
    DEFAULT_SALT_COUNT,
    SMALL_SALT_COUNT,
    alias_columns,
    salted_join,
)
from wickwork.operators.quantiles import exact_quantiles
from wickwork.operators.series import PRODUCT_HISTORY, collapse_runs, unchanged
from wickwork.runtime import materialize, with_size_stats
from wickwork.schemas import CANDLE_KEY

# Scales a median absolute deviation to standard deviations (Iglewicz and Hoaglin, 1993).
_MAD_SCALE = 0.6745


def profile_candles(candles: DataFrame, products: DataFrame) -> DataFrame:
    """Compute anomaly counts, completeness and staleness for every stored or listed product."""
    timestamp, high, low = map(F.col, ("timestamp", "high", "low"))
    is_out_of_range = (F.least("open", "close") < low) | (
        F.greatest("open", "close") > high
    )
    counts = {
        "n_candles": F.count("*"),
        "n_off_hour": F.count_if(timestamp % HOUR != 0),
        "n_outside_range": F.count_if(is_out_of_range),
        "n_flat": F.count_if(high == low),
        "n_zero_volume": F.count_if(F.col("volume") == 0),
        "n_rounded_away": F.count_if(
            prices.average_price() < 0.5 / 10**prices.PRICE_DIGITS
        ),
    }
    # Count distinct hours with 64-bit bitmaps, which shuffles one row per bitmap instead of one per hour.
    hour = floor_div(timestamp, HOUR)
    earliest = F.min("earliest")
    latest = F.max("latest")
    hour_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (hour % 64).cast("int")
    )
    hours_spanned = floor_div(latest, HOUR) - floor_div(earliest, HOUR) + 1
    product_stats = (
        candles.groupBy("product", floor_div(hour, 64))
        .agg(
            *alias_columns(
                **counts,
                hours=F.bit_or(hour_bit),
                earliest=F.min(timestamp),
                latest=F.max(timestamp),
            )
        )
        .groupBy("product")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *alias_columns(
                completeness=F.sum(F.bit_count("hours")) / hours_spanned, latest=latest
            ),
        )
        .withColumn(
            "seconds_behind", candles.agg(F.max(timestamp)).scalar() - F.col("latest")
        )
    )
    return (
        product_stats.join(
            products.select("product", F.lit(True).alias("listed")), "product", "full"
        )
        .fillna({"listed": False, **dict.fromkeys(counts, 0)})
        .select("product", "listed", *counts, "completeness", "seconds_behind")
    )


def reconcile_with_trades(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile each hour's trades with its candle, reporting out-of-range prices and volume coverage."""
    join_keys = list(CANDLE_KEY)
    price = F.col("price")
    deduped_trades = bars.deduplicate_trades(trades).withColumn(
        "timestamp", bars.trade_bucket(HOUR)
    )
    traded_hours = bars.filter_valid_trades(trades).select(
        "product", bars.trade_bucket(HOUR).alias("timestamp")
    )
    bands = candles.join(traded_hours.distinct(), join_keys, "left_semi").select(
        *join_keys, "low", "high", "volume"
    )
    is_out_of_range = (price < F.col("low")) | (price > F.col("high"))
    return (
        salted_join(
            deduped_trades, bands, join_keys, "trade_id", "left", SMALL_SALT_COUNT
        )
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                n_trades=F.count("*"),
                trade_volume=F.sum("quantity"),
                candle_volume=F.max("volume"),
                n_outside=F.sum(is_out_of_range.cast("long")),
            )
        )
        .withColumn("coverage", F.try_divide("trade_volume", "candle_volume"))
    )


def find_flat_runs(candles: DataFrame, min_candles: int = 3) -> DataFrame:
    """Find runs of consecutive candles with a constant price, which indicate trading halts or stale feeds."""
    price_cols = ("open", "high", "low", "close")
    run_inputs = candles.select(
        *CANDLE_KEY,
        "volume",
        *alias_columns(
            last_timestamp=F.col("timestamp"),
            n_candles=F.lit(1),
            price=F.when(
                F.least(*price_cols) == F.greatest(*price_cols), F.col("close")
            ),
        ),
    )
    aggregations = {
        "timestamp": F.min,
        "last_timestamp": F.max,
        "n_candles": F.sum,
        "price": F.max,
        "volume": F.sum,
    }
    runs = collapse_runs(run_inputs, PRODUCT_HISTORY, unchanged("price"), aggregations)
    return (
        runs.filter(F.col("price").isNotNull() & (F.col("n_candles") >= min_candles))
        .select("product", *aggregations)
        .withColumnRenamed("timestamp", "first_timestamp")
    )


def find_outliers(
    candles: DataFrame, threshold: float = 3.5, min_candles: int = 24
) -> DataFrame:
    """Find price change outliers per product using the modified z-score, which is robust to extreme values."""
    keys = ["product"]

    def compute_medians(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return exact_quantiles(
            df, keys, value_col, "timestamp", midpoint=True, **{output_col: 0.5}
        )

    deviation = F.col("change_pct") - F.col("median_change")
    changes = candles.select(*CANDLE_KEY, prices.price_change_pct().alias("change_pct"))
    medians = materialize(
        compute_medians(changes, "change_pct", "median_change")
        .filter(F.col("n") >= min_candles)
        .drop("n")
    )
    with_median = salted_join(changes, medians, keys, "timestamp")
    mad_by_product = compute_medians(
        with_median.withColumn("distance", F.abs(deviation)), "distance", "mad"
    )
    return (
        salted_join(
            with_median, with_size_stats(mad_by_product.drop("n")), keys, "timestamp"
        )
        .withColumn("score", F.try_divide(_MAD_SCALE * deviation, F.col("mad")))
        .filter(F.abs("score") > threshold)
    )


def compare_cross_rates(
    candles: DataFrame, products: DataFrame, currency: str = USD
) -> DataFrame:
    """Compare each cross pair's close with the rate implied by its two legs quoted in ``currency``."""
    suffix = f"-{currency}"
    pairs = products.filter(F.col("quote_asset") != currency)
    joined = salted_join(
        candles.select(*CANDLE_KEY, "close"), pairs, ["product"], "timestamp"
    )
    # Only the quote side is skewed: an asset is the base of a few pairs, but may be the quote of most.
    for side, salt_count in {"base": 1, "quote": DEFAULT_SALT_COUNT}.items():
        leg = F.concat(f"{side}_asset", F.lit(suffix))
        closes = candles.filter(F.col("product").endswith(suffix)).select(
            "timestamp", F.col("product").alias("leg"), F.col("close").alias(side)
        )
        leg_closes = salted_join(
            closes,
            pairs.select(leg.alias("leg")).distinct(),
            ["leg"],
            "timestamp",
            "left_semi",
        )
        joined = salted_join(
            joined.withColumn("leg", leg),
            leg_closes,
            ["leg", "timestamp"],
            "product",
            salts=salt_count,
        )
    implied_close = F.col("base") / F.col("quote")
    deviation = prices.percent_change(implied_close, F.col("close"))
    return joined.select(
        *CANDLE_KEY,
        "close",
        *alias_columns(implied_close=implied_close, deviation_pct=deviation),
    )
