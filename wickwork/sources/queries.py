"""Predefined queries that read and transform the data in a market data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MINUTE
from wickwork.functions import times
from wickwork.operators import bars, cleaning
from wickwork.operators.frames import union_all
from wickwork.runtime import scratch_folder
from wickwork.schemas import CANDLE_KEY, OHLCV, RAW_FIELDS
from wickwork.sources.archives import archive_candles, parse_archives
from wickwork.sources.feeds import FeedSource
from wickwork.sources.folders import save_output
from wickwork.sources.market_data import MarketData
from wickwork.sources.responses import (
    failed_responses,
    parse_responses,
    response_candles,
)


def sliced_source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpacked, unvalidated candles for the configured products in the default time range."""
    data = MarketData(spark, folder)
    raw_df = FeedSource(data.raw_candles.drop("fetched_at")).scan(data.products)
    return cleaning.unpack_candles(raw_df).select(
        "seq", "product", "n_fields", *RAW_FIELDS
    )


def decode_responses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the unpacked elements of usable responses and write failed responses under ``output``."""
    output = output or scratch_folder(spark, "decode-responses")
    parsed = parse_responses(MarketData(spark, folder).api_responses)
    save_output(failed_responses(parsed), f"{output}/failed_responses")
    elements = cleaning.unpack_candles(response_candles(parsed))
    return elements.select("response_id", "pos", "product", "n_fields", *RAW_FIELDS)


def clean_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return valid feed rows, enriched and sorted, and write rejected row counts per product under ``output``."""
    output = output or scratch_folder(spark, "clean-feed")
    raw_df = MarketData(spark, folder).raw_candles
    rejected_df = cleaning.validate(raw_df).filter(F.col("reason").isNotNull())
    save_output(
        rejected_df.groupBy("product").agg(F.count("*").alias("skipped")),
        f"{output}/skipped",
    )
    cleaned_df = cleaning.clean(raw_df).withColumn(
        "datetime", times.format_iso_timestamp(F.col("datetime"))
    )
    return cleaned_df.orderBy(*CANDLE_KEY, "seq")


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union the valid hourly candles from the feed, API responses and archives, tagged by source."""
    data = MarketData(spark, folder)
    hourly_responses = data.api_responses.filter(F.col("granularity") == HOUR)
    sources = [
        ("feed", "seq", data.raw_candles),
        (
            "response",
            "response_id",
            response_candles(parse_responses(hourly_responses)),
        ),
        ("archive", "archive_id", archive_candles(parse_archives(data.raw_archives))),
    ]
    return union_all(
        cleaning.valid_candles(raw_df).select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("source_id"),
            *CANDLE_KEY,
            *OHLCV,
        )
        for source, id_column, raw_df in sources
    )


def trades_to_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into 1-minute, 15-minute and hourly candles."""
    trades = MarketData(spark, folder).trades
    return bars.candles_at_granularities(trades, (MINUTE, 15 * MINUTE, HOUR))


def resample_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the stored candles to 6-hour and daily intervals and recompute their price metrics."""
    candles = MarketData(spark, folder).stored_candles
    resampled = bars.resample(candles, (6 * HOUR, DAY), n_candles=F.count("*"))
    return cleaning.enrich(resampled).drop("datetime")
