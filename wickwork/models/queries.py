"""Predefined model queries over a market data folder.

Models that take a cutoff are trained on candles before the default start. Forecasts write their holdout
metrics under ``output``, which defaults to a new scratch folder.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from wickwork.config import DEFAULTS
from wickwork.models import forecasts
from wickwork.models.anomalies import anomaly_scores
from wickwork.models.garch import fit_garch
from wickwork.models.regimes import detect_regimes
from wickwork.models.segments import segment_products
from wickwork.runtime import scratch_folder
from wickwork.sources.folders import Location, generate_run_name
from wickwork.sources.market_data import MarketData

log = logging.getLogger(__name__)


def _report_forecast(
    target: str, forecast: forecasts.Forecast, output: str | None
) -> DataFrame:
    spark = forecast.predictions.sparkSession
    report = (
        Location(spark, output or scratch_folder(spark, "scores"))
        / f"{target}-{generate_run_name()}.json"
    )
    report.write_text(json.dumps(forecast.scores))
    log.info(
        "%s forecast on held-out candles: %s, kept in %s",
        target,
        forecast.scores,
        report.path,
    )
    return forecast.predictions


def volatility_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the predicted and actual spread of each held-out candle."""
    candles = MarketData(spark, folder).stored_candles
    return _report_forecast(
        "spread", forecasts.forecast_spread(candles, DEFAULTS.start), output
    )


def direction_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the probability that each held-out candle closes above its open, with the actual outcome."""
    candles = MarketData(spark, folder).stored_candles
    return _report_forecast(
        "direction", forecasts.forecast_direction(candles, DEFAULTS.start), output
    )


def volume_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the predicted and actual volume of each product's last 24 candles."""
    return _report_forecast(
        "volume",
        forecasts.forecast_volume(MarketData(spark, folder).stored_candles),
        output,
    )


def product_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into five segments by volatility, activity and price behaviour."""
    return segment_products(MarketData(spark, folder).stored_candles)


def candle_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score from each held-out candle's return, range and volume."""
    return anomaly_scores(MarketData(spark, folder).stored_candles, DEFAULTS.start)


def conditional_variance_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model and forecast the variance for every product."""
    return fit_garch(MarketData(spark, folder).stored_candles)


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each product's history into calm and turbulent periods."""
    return detect_regimes(MarketData(spark, folder).stored_candles)
