"""Predefined data quality queries over a market data folder."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.config import DAY, DEFAULTS
from wickwork.quality import calls, feed, gaps, table
from wickwork.runtime import scratch_folder
from wickwork.sources.folders import save_output
from wickwork.sources.market_data import MarketData


def quarantine_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return rejected feed rows with reasons, and write them with their raw values to ``<output>/quarantine``."""
    output = output or scratch_folder(spark, "rejects")
    rejects = feed.rejected_rows(MarketData(spark, folder).raw_candles)
    return save_output(rejects, f"{output}/quarantine").drop("candle")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetched, valid and skipped candles per product, with skips broken down by validation rule."""
    data = MarketData(spark, folder)
    return feed.validation_counts(data.raw_candles, data.products)


def upsert_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates that a full reload of the feed would apply."""
    data = MarketData(spark, folder)
    return feed.change_log(data.raw_candles, data.stored_candles)


def candle_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each candle received from the exchange."""
    return feed.revision_history(MarketData(spark, folder).raw_candles)


def table_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each product as of the end of each day in the default range."""
    days = (DEFAULTS.end + 1 - DEFAULTS.start) // DAY
    return feed.summarise_as_of(
        MarketData(spark, folder).raw_candles, DEFAULTS.start + DAY, days
    )


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the ingestion lag of completed candles per product."""
    return feed.measure_freshness(MarketData(spark, folder).raw_candles)


def approx_distinct_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct candles received."""
    return feed.estimate_redundancy(MarketData(spark, folder).raw_candles)


def request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise API call outcomes per product, including how many requests succeeded on retry."""
    return calls.summarise_call_outcomes(MarketData(spark, folder).api_responses)


def unfetched_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time ranges of failed requests that no usable response covers."""
    return calls.find_retry_ranges(MarketData(spark, folder).api_responses)


def candle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each product's history, with their hours of exchange-wide outage."""
    return gaps.gaps_with_outages(MarketData(spark, folder).stored_candles)


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a continuous, forward-filled hourly series for every product."""
    return gaps.fill_gaps(MarketData(spark, folder).stored_candles)


def table_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each product for data quality issues that validation does not catch."""
    data = MarketData(spark, folder)
    return table.profile_candles(data.stored_candles, data.products)


def reconcile_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored candles with the captured trades."""
    data = MarketData(spark, folder)
    return table.reconcile_with_trades(data.stored_candles, data.trades)


def flat_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of three or more consecutive candles with a constant price."""
    return table.find_flat_runs(MarketData(spark, folder).stored_candles)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return candles whose price change is an outlier for their product."""
    return table.find_outliers(MarketData(spark, folder).stored_candles)


def cross_rate_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-USD pair's deviation from the cross rate implied by its USD pairs."""
    data = MarketData(spark, folder)
    return table.compare_cross_rates(data.stored_candles, data.products)
