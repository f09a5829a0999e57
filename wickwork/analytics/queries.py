"""Built-in analytics queries over a market data folder."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.analytics import currency, indicators, market, summaries
from wickwork.analytics.comovement import find_comoving_products
from wickwork.analytics.similar_pairs import find_similar_pairs
from wickwork.config import DEFAULTS
from wickwork.sources.market_data import MarketData


def rolling_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candle with its trailing 24-hour mean, bands, high, low and volume."""
    return indicators.price_bands(MarketData(spark, folder).stored_candles)


def average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find crossovers of each product's 12-candle and 48-candle moving averages."""
    return indicators.find_crossovers(MarketData(spark, folder).stored_candles)


def exponential_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each product's full history."""
    return indicators.macd(MarketData(spark, folder).stored_candles)


def strength_and_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-candle relative strength index and average true range."""
    return indicators.rsi_and_atr(MarketData(spark, folder).stored_candles)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's maximum drawdown and when it recovered."""
    return indicators.compute_max_drawdowns(MarketData(spark, folder).stored_candles)


def candle_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dojis, hammers, shooting stars and engulfing candles."""
    return indicators.detect_candle_patterns(MarketData(spark, folder).stored_candles)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which a product's volume exceeded five times its recent median."""
    return indicators.detect_volume_spikes(MarketData(spark, folder).stored_candles)


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade with the running intraday volume-weighted average price."""
    return indicators.intraday_vwap(MarketData(spark, folder).trades)


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summed, compounded and open-to-close returns per product and month."""
    return summaries.returns_by_month(MarketData(spark, folder).candles)


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volatility per product and day from spreads, returns and ranges."""
    return summaries.volatility_by_day(MarketData(spark, folder).stored_candles)


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return summaries.top_movers(MarketData(spark, folder).stored_candles)


def volume_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's mean volume and spread by hour, for weekdays and weekends."""
    return summaries.seasonality(MarketData(spark, folder).stored_candles)


def approx_spread_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate spread quantiles per product and for the whole market."""
    return summaries.spread_quantiles(MarketData(spark, folder).stored_candles)


def approx_busiest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which products account for at least one percent of each day's trade messages."""
    return summaries.busiest_products(MarketData(spark, folder).trades)


def benchmark_beta(
    spark: SparkSession, folder: str, benchmark: str = DEFAULTS.products[0]
) -> DataFrame:
    """Compute each product's beta against the benchmark product."""
    return market.betas(MarketData(spark, folder).stored_candles, benchmark)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return correlations among the fifty most traded USD products."""
    data = MarketData(spark, folder)
    return market.correlations(data.stored_candles, data.products)


def market_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top three principal components of the fifty longest product histories."""
    return market.compute_principal_components(MarketData(spark, folder).stored_candles)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted hourly index per quote asset, with advancers and decliners."""
    data = MarketData(spark, folder)
    return market.equal_weight_index(data.stored_candles, data.products)


def usd_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's daily USD turnover across all its pairs."""
    data = MarketData(spark, folder)
    return currency.daily_turnover(data.stored_candles, data.products)


def usd_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each asset's USD rate, converting through intermediate pairs as needed."""
    data = MarketData(spark, folder)
    return currency.conversion_rates(data.stored_candles, data.products)


def similar_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find nearly all product pairs whose returns have a cosine similarity of at least 0.8."""
    return find_similar_pairs(MarketData(spark, folder).stored_candles)


def comoving_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that move together, directly or transitively."""
    return find_comoving_products(MarketData(spark, folder).stored_candles)
