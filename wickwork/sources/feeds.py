"""Raw candle sources, queried by product and time range."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import DAY, DEFAULTS, HOUR, LoadDefaults
from wickwork.functions.numbers import floor_div
from wickwork.functions.validation import usable_time
from wickwork.operators.frames import salted_semi_join

Products = Sequence[str] | DataFrame | None

_UNDATED_SLICE = -(2**63)


def product_frame(
    spark: SparkSession, products: Products, default: Sequence[str] = DEFAULTS.products
) -> DataFrame:
    """Return distinct IDs from a list or a DataFrame's ``product`` column. Use ``default`` for ``None`` or ``[]``."""
    if not isinstance(products, DataFrame):
        ids = F.explode(F.lit(list(products or default))).alias("product")
        products = spark.range(1, numPartitions=1).select(ids)
    return products.select("product").distinct()


def with_fixed_range(products: DataFrame, start: int, end: int) -> DataFrame:
    return products.withColumns(
        {"start": F.lit(start).cast("long"), "end": F.lit(end).cast("long")}
    )


def slice_ranges(ranges: DataFrame, slice_seconds: int) -> DataFrame:
    """Split ranges at multiples of ``slice_seconds``. An inverted range produces no slices."""
    if slice_seconds < 1:
        raise ValueError("a slice must be at least one second long")
    start, end = F.col("start"), F.col("end")
    slice_ids = F.sequence(
        floor_div(start, slice_seconds), floor_div(end, slice_seconds)
    )
    boundary = F.col("slice") * slice_seconds
    bounds = {
        "slice_start": F.greatest(start, boundary),
        "slice_end": F.least(end, boundary + slice_seconds - 1),
    }
    return (
        ranges.filter(start <= end)
        .withColumn("slice", F.explode(slice_ids))
        .withColumns(bounds)
    )


def in_range(start: Column | int, end: Column | int) -> Column:
    """Return a predicate matching raw candles between ``start`` and ``end``, inclusive.

    Candles without a usable timestamp match every range, so they reach validation and are counted.
    """
    return F.coalesce(usable_time().between(start, end), F.lit(True))


class CandleSource(ABC):
    """Base class for sources of raw candles with an interval of ``granularity`` seconds."""

    granularity: int

    def defaults(self) -> LoadDefaults:
        """Return the default load parameters for this source."""
        return LoadDefaults()

    @abstractmethod
    def products(self) -> DataFrame:
        """Return the available products in a ``product`` column, which may contain duplicates."""

    @abstractmethod
    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Return only the raw candles within ``ranges``, which has one ``(product, start, end)`` row per product."""


class FeedSource(CandleSource):
    """A candle source backed by an already landed feed with a single granularity."""

    def __init__(self, raw: DataFrame, granularity: int = HOUR):
        self.raw = raw
        self.granularity = granularity

    def products(self) -> DataFrame:
        return self.raw.select("product")

    def fetch(self, ranges: DataFrame) -> DataFrame:
        bounds = ranges.filter(F.col("start") <= F.col("end")).select(
            "product", "start", "end"
        )
        return salted_semi_join(
            self.raw, bounds, ["product"], "seq", in_range(F.col("start"), F.col("end"))
        )

    def scan(
        self,
        products: Products = None,
        start: int = DEFAULTS.start,
        end: int = DEFAULTS.end,
        granularity: int = HOUR,
        slice_seconds: int = DAY,
    ) -> DataFrame:
        """Return deduplicated rows for the given products and time range, read in parallel time slices."""
        if granularity != self.granularity:
            raise ValueError(
                f"this feed holds {self.granularity} s candles, not {granularity} s"
            )
        ranges = with_fixed_range(
            product_frame(self.raw.sparkSession, products), start, end
        )
        undated_slices = ranges.filter(F.lit(start <= end)).withColumn(
            "slice", F.lit(_UNDATED_SLICE)
        )
        slices = (
            slice_ranges(ranges, slice_seconds)
            .select(*undated_slices.columns)
            .union(undated_slices)
        )

        epoch_seconds = F.floor(usable_time())
        slice_id = F.coalesce(
            floor_div(epoch_seconds, slice_seconds), F.lit(_UNDATED_SLICE)
        )
        return (
            self.raw.filter(in_range(start, end))
            .withColumn("slice", slice_id)
            .join(slices, ["product", "slice"], "left_semi")
            .select(*self.raw.columns)
            .distinct()
        )
