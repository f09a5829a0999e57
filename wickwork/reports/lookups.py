"""Candle table lookups: SQL queries, previews and batched time range aggregation."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div, floor_to
from wickwork.operators.bars import ohlcv_aggregates
from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    alias_columns,
    salted_join,
    union_all,
)
from wickwork.schemas import CANDLE_KEY, OHLCV

# Bucket widths in seconds of the rollup levels used for range queries; each divides the next. They
# cover a single candle, 18 hours, 48 days, 8 years, and more than the entire timestamp range.
_LEVEL_WIDTHS = (1, 2**16, 2**22, 2**28, 2**38)
# Coarser levels get more salts: more of a product's ranges share a join key, with fewer rollups to replicate.
_LEVEL_SALTS = (1, 8, 64, 64)


def query_candles(
    candles: DataFrame, sql: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query, with optional ``:named`` parameters, against the ``candles`` temp view."""
    candles.createOrReplaceTempView("candles")
    return candles.sparkSession.sql(sql, args=args)


def preview(candles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows, sorted by key so the result is deterministic."""
    return candles.orderBy(*CANDLE_KEY).limit(limit)


def summarise_ranges(
    candles: DataFrame, selections: DataFrame, id_col: str
) -> DataFrame:
    """Add OHLCV aggregates and ``n_candles`` to each ``(product, start, end)`` selection.

    A direct range join would cost O(selections * candles) for a hot product. Instead, candles are
    rolled up at a few bucket widths, and each range uses the coarsest buckets it fully contains. Finer
    buckets are only needed at its two boundaries, so the cost does not grow with the range's length.
    """
    range_key = ["product", "start", "end"]
    start = F.col("start")
    end = F.col("end")
    timestamp = F.col("timestamp")
    ranges = selections.select(*range_key).filter(start <= end).distinct()

    def is_bucket_in_range(width: Column) -> Column:
        return (floor_to(timestamp, width) >= start) & (
            floor_to(timestamp, width) + width - 1 <= end
        )

    parent_width = F.col("parent_width")
    boundary_parents = F.array_distinct(
        F.array(floor_div(start, parent_width), floor_div(end, parent_width))
    )
    probes = ranges.select("*", _explode_levels(0)).withColumn(
        "parent", F.explode(boundary_parents)
    )
    salt_count = F.map_from_arrays(
        F.lit(list(_LEVEL_WIDTHS[:-1])), F.lit(list(_LEVEL_SALTS))
    )[F.col("width").cast("int")]
    salted_probes = probes.withColumn("_salt", F.pmod(F.hash(start, end), salt_count))
    covered_by_parent = is_bucket_in_range(parent_width) & (
        parent_width < _LEVEL_WIDTHS[-1]
    )
    summaries = (
        _pieces(candles)
        .withColumn("parent", floor_div(timestamp, parent_width))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .join(salted_probes, ["product", "width", "parent_width", "parent", "_salt"])
        .filter(is_bucket_in_range(F.col("width")) & ~covered_by_parent)
        .groupBy(*range_key)
        .agg(F.sum("n_candles").alias("n_candles"), *ohlcv_aggregates())
    )
    joined = salted_join(
        selections, summaries, range_key, id_col, "left", SMALL_SALT_COUNT
    )
    return joined.fillna({"n_candles": 0})


def _explode_levels(min_level: int) -> Column:
    """Generate one ``(width, parent_width)`` row for every level from ``min_level`` up."""
    width_pairs = zip(_LEVEL_WIDTHS[min_level:], _LEVEL_WIDTHS[min_level + 1 :])
    levels = F.array(
        *(
            F.struct(F.lit(width), F.lit(parent_width))
            for width, parent_width in width_pairs
        )
    )
    return F.inline(levels.cast("array<struct<width: bigint, parent_width: bigint>>"))


def _pieces(candles: DataFrame) -> DataFrame:
    """Return the union of the individual candles and their rollups at every bucket width."""

    def roll_up(df: DataFrame) -> DataFrame:
        bucket_start = floor_to(F.col("timestamp"), F.col("width")).alias("piece_start")
        return (
            df.groupBy("product", "width", "parent_width", bucket_start)
            .agg(*ohlcv_aggregates(), F.sum("n_candles").alias("n_candles"))
            .withColumnRenamed("piece_start", "timestamp")
        )

    def with_level_widths(df: DataFrame, level: int) -> DataFrame:
        level_width, parent_width = (
            F.lit(width).cast("long") for width in _LEVEL_WIDTHS[level : level + 2]
        )
        return df.withColumns({"width": level_width, "parent_width": parent_width})

    base_candles = candles.select(
        *CANDLE_KEY, *OHLCV, *alias_columns(n_candles=F.lit(1).cast("long"))
    )
    fine_rollups = roll_up(with_level_widths(base_candles, 1))
    coarse_rollups = roll_up(
        fine_rollups.select(*base_candles.columns, _explode_levels(2))
    )
    return union_all([with_level_widths(base_candles, 0), fine_rollups, coarse_rollups])
