"""Report time series computed from enriched candles, for any number of products."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices, times
from wickwork.functions.numbers import floor_div, split_for_exact_sum
from wickwork.operators.frames import salted_join, union_all
from wickwork.operators.series import PRODUCT_HISTORY, running_sum
from wickwork.runtime import with_size_stats
from wickwork.sources.candle_table import product_totals, select_candles

SUBTOTAL_SCHEMA = f"_exact decimal(38,{prices.PERCENT_DIGITS}), _oversized double"


def with_spread(candles: DataFrame) -> DataFrame:
    """Add each candle's high-low spread, mid price, and spread as a percentage of the mid price."""
    return candles.withColumns(
        {
            "spread": prices.spread(),
            "mid_price": prices.mid_price(),
            "spread_pct": prices.spread_pct(),
        }
    )


def _change_terms() -> dict[str, Column]:
    exact, oversized = split_for_exact_sum(
        F.col("price_change_pct"), prices.PERCENT_DIGITS
    )
    return {"_exact": exact, "_oversized": oversized}


def change_subtotals(candles: DataFrame, *periods: Column) -> DataFrame:
    """Sum ``price_change_pct`` per product and period into the columns of ``SUBTOTAL_SCHEMA``."""
    return candles.groupBy("product", *periods).agg(
        *(F.sum(term).alias(name) for name, term in _change_terms().items())
    )


def with_cumulative_change(
    candles: DataFrame, earlier: DataFrame | None = None, in_ranges: bool = False
) -> DataFrame:
    """Add each product's running total of ``price_change_pct``.

    The total is a simple sum, not compounded. It uses decimal arithmetic, so +10 and -10 give
    exactly 0 and the result does not depend on partitioning. ``earlier`` holds the
    :func:`change_subtotals` of preceding candles, which seed the running total.
    ``in_ranges`` range-partitions the output by product and time.
    """
    terms = _change_terms()
    df = candles.withColumns(terms)
    if earlier is not None:
        initial_totals = earlier.groupBy("product").agg(
            *(F.sum(name).alias(name) for name in terms)
        )
        df = union_all([df, initial_totals.withColumn("timestamp", F.lit(-1))])
    series_spec = replace(PRODUCT_HISTORY, in_ranges=in_ranges)
    return (
        running_sum(df, series_spec, **{name: F.col(name) for name in terms})
        .filter(F.col("timestamp") >= 0)
        .withColumn(
            "cumulative_change", F.col("_exact").cast("double") + F.col("_oversized")
        )
        .drop(*terms)
    )


def compare(candles: DataFrame, product_a: str, product_b: str) -> DataFrame:
    """Pivot two products into one row per datetime, with nulls where a product has no candle."""
    products_by_suffix = {"a": product_a, "b": product_b}
    pivot_cols = [
        F.max(F.when(F.col("product") == product, F.col(measure))).alias(
            f"{measure}_{suffix}"
        )
        for measure in ("volume", "avg_price", "high", "low")
        for suffix, product in products_by_suffix.items()
    ]
    selected_candles = select_candles(candles, list(products_by_suffix.values()))
    return selected_candles.groupBy("datetime").agg(*pivot_cols).orderBy("datetime")


def downsample(
    candles: DataFrame, measure: str = "volume", bucket_count: int = 50
) -> DataFrame:
    """Downsample each product's series for charting, preserving peaks and troughs.

    Each of ``bucket_count`` equal-width time buckets keeps its first, last, minimum and maximum
    point, breaking ties by earliest timestamp (M4 aggregation; Jugel et al., 2014).
    """
    timestamp = F.col("timestamp")
    value = F.col(measure)
    first_timestamp = F.col("first_timestamp")
    bucket = floor_div(
        (timestamp - first_timestamp) * bucket_count,
        F.col("last_timestamp") - first_timestamp + 1,
    )

    def min_point_by(sort_key: Column) -> Column:
        return F.min_by(F.struct(timestamp, value), F.struct(sort_key, timestamp))

    m4_points = F.array(*map(min_point_by, (timestamp, -timestamp, value, -value)))
    return (
        salted_join(
            candles, with_size_stats(product_totals(candles)), ["product"], "timestamp"
        )
        .groupBy("product", bucket.cast("int").alias("bucket"))
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select("product", "bucket", F.inline("kept"))
        .select(
            "product",
            times.from_seconds(timestamp).alias("datetime"),
            "bucket",
            measure,
        )
    )
