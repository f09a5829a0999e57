"""Predefined report queries over a market data folder.

Queries that write files put them under ``output``, which defaults to a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DEFAULTS, HOUR
from wickwork.operators import bars, cleaning
from wickwork.plans.requests import explode_products, parse_bounds
from wickwork.reports import lookups, series
from wickwork.reports.export import Export, export_and_summarise, write_exports
from wickwork.runtime import scratch_folder
from wickwork.schemas import OHLCV
from wickwork.sources.market_data import MarketData

PRODUCT_TOTALS_SQL = """
    SELECT product,
           count(*) AS n_candles,
           min(timestamp) AS first_timestamp,
           max(timestamp) AS last_timestamp,
           replace(
               string(timestampadd(SECOND, max(timestamp) + 1, TIMESTAMP_NTZ '1970-01-01')), ' ', 'T'
           ) || '+00:00' AS resume_from
    FROM candles
    GROUP BY product
"""


def _export_report(
    name: str, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    export = Export(name, output or scratch_folder(spark, "reports"))
    return write_exports(MarketData(spark, folder).candles, [export])[0]


def hourly_volume_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each product's traded volume over time."""
    return _export_report("hourly_volume", spark, folder, output)


def average_price_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each product's average price over time."""
    return _export_report("avg_price", spark, folder, output)


def price_volatility_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each candle's high-low range and its spread as a percentage of the mid price."""
    return _export_report("price_volatility", spark, folder, output)


def price_change_trends_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each candle's percent change and its running total per product."""
    return _export_report("price_change_trends", spark, folder, output)


def export_report_sets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the three report sets as CSV, JSON and Parquet respectively, and return a summary."""
    output = output or scratch_folder(spark, "report-sets")
    formats = {"required": "csv", "additional": "json", "all": "parquet"}
    return export_and_summarise(MarketData(spark, folder).candles, output, formats)


def compare_products(
    spark: SparkSession,
    folder: str,
    product_a: str = DEFAULTS.products[0],
    product_b: str = DEFAULTS.products[1],
) -> DataFrame:
    """Compare the volume, average price and high-low range of two products, aligned by time."""
    return series.compare(MarketData(spark, folder).candles, product_a, product_b)


def adhoc_sql_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Query the row count and time range of each stored product using SQL."""
    return lookups.query_candles(MarketData(spark, folder).candles, PRODUCT_TOTALS_SQL)


def preview_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the candle table."""
    return lookups.preview(MarketData(spark, folder).candles)


def candle_range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one aggregated candle for each product and time range in the parseable load requests."""
    data = MarketData(spark, folder)
    selections = explode_products(parse_bounds(data.load_requests).filter("readable"))
    summaries = lookups.summarise_ranges(data.stored_candles, selections, "request_id")
    return summaries.select("request_id", "product", "n_candles", *OHLCV)


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each product's volume to at most 200 points, preserving endpoints, peaks and troughs."""
    return series.downsample(MarketData(spark, folder).stored_candles)


def trades_to_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into hourly candles and compute their cumulative price change."""
    hourly = bars.candles_from_trades(MarketData(spark, folder).trades, HOUR)
    trends = series.with_cumulative_change(
        cleaning.enrich(hourly.filter(F.col("timestamp") > 0))
    )
    return trends.select(
        "product", "datetime", "open", "close", "price_change_pct", "cumulative_change"
    )
