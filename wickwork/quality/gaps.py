"""Detect and fill hourly gaps in candles. A candle belongs to the UTC hour that contains its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR
from wickwork.functions import times
from wickwork.functions.numbers import floor_div, floor_to
from wickwork.operators.frames import keep_first, alias_columns, salted_join
from wickwork.operators.series import (
    PRODUCT_HISTORY,
    SeriesSpec,
    running_sum,
    with_previous,
)
from wickwork.runtime import task_count
from wickwork.schemas import CANDLE_KEY, OHLCV

_FILL_CHUNK = 1_000 * HOUR


def _rows_after_gaps(hourly: DataFrame, **carried: str) -> DataFrame:
    """Return each gap's first and last missing hour, plus the ``carried`` columns of the preceding row."""
    timestamp = F.col("timestamp")
    prev_timestamp = F.col("before")
    return (
        with_previous(hourly, PRODUCT_HISTORY, before="timestamp", **carried)
        .filter(timestamp - prev_timestamp > HOUR)
        .select(
            "product",
            *alias_columns(gap_start=prev_timestamp + HOUR, gap_end=timestamp - HOUR),
            *carried,
        )
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return each run of missing hours in a product's history, with bounds in epoch seconds."""
    candle_hours = candles.select(
        "product", floor_to(F.col("timestamp"), HOUR).alias("timestamp")
    )
    missing_hours = floor_div(F.col("gap_end") - F.col("gap_start"), HOUR) + 1
    return _rows_after_gaps(candle_hours).withColumn("missing_hours", missing_hours)


def gaps_with_outages(candles: DataFrame) -> DataFrame:
    """Return each gap with its number of outage hours, in which no product has a candle.

    Hours with at least one candle are numbered once. The indexes on either side of a gap give the
    number of active hours inside it, which avoids exploding gaps into hourly rows.
    """
    active_hours = candles.select(
        floor_to(F.col("timestamp"), HOUR).alias("hour")
    ).distinct()
    indexed_hours = running_sum(
        active_hours, SeriesSpec((), ("hour",), 365 * DAY), number=F.lit(1)
    )
    gaps = find_gaps(candles)
    for name, hour in {
        "before": F.col("gap_start") - HOUR,
        "after": F.col("gap_end") + HOUR,
    }.items():
        gaps = salted_join(
            gaps.withColumn("hour", hour), indexed_hours, ["hour"], "product", "left"
        )
        gaps = gaps.withColumnRenamed("number", name)
    return gaps.select(
        "product",
        *alias_columns(
            gap_start=times.from_seconds(F.col("gap_start")),
            gap_end=times.from_seconds(F.col("gap_end")),
            missing_hours=F.col("missing_hours"),
            outage_hours=F.col("missing_hours")
            - (F.col("after") - F.col("before") - 1),
        ),
    )


def fill_gaps(candles: DataFrame) -> DataFrame:
    """Return a continuous hourly series per product; ``filled`` rows forward-fill the close with zero volume.

    Long gaps are split into chunks and repartitioned before they are exploded.
    """
    truncated = candles.select(
        "product",
        *alias_columns(
            timestamp=floor_to(F.col("timestamp"), HOUR), exact=F.col("timestamp")
        ),
        *OHLCV,
    )
    hourly = keep_first(truncated, CANDLE_KEY, "exact").drop("exact")

    chunk_start = F.col("chunk")
    gap_end = F.col("gap_end")
    chunk_hours = F.sequence(
        chunk_start, F.least(chunk_start + _FILL_CHUNK - HOUR, gap_end), F.lit(HOUR)
    )
    filled_rows = (
        _rows_after_gaps(hourly.select(*CANDLE_KEY, "close"), carried="close")
        .withColumn(
            "chunk", F.explode(F.sequence("gap_start", gap_end, F.lit(_FILL_CHUNK)))
        )
        .repartition(task_count(candles.sparkSession), "product", chunk_start)
        .withColumn("timestamp", F.explode(chunk_hours))
        .withColumns({**dict.fromkeys(OHLCV, F.col("carried")), "volume": F.lit(0.0)})
        .select(*hourly.columns, F.lit(True).alias("filled"))
    )
    series = hourly.withColumn("filled", F.lit(False)).unionByName(filled_rows)
    datetime = times.from_seconds(F.col("timestamp")).alias("datetime")
    return series.select("product", datetime, *OHLCV, "filled")
