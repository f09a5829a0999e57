"""Per-product unit vectors of log returns over time, whose dot product is the cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.config import WEEK
from wickwork.functions import prices
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.schemas import CANDLE_KEY

MIN_CANDLES = 48
TIME_BUCKET_SECONDS = 4 * WEEK


def find_comparable_products(
    candles: DataFrame, min_candles: int = MIN_CANDLES
) -> DataFrame:
    """Compute the L2 ``norm`` of log returns, keeping products with enough candles and a non-zero norm."""
    log_return = prices.log_return()
    return (
        candles.groupBy("product")
        .agg(
            *alias_columns(n=F.count("*"), norm=F.sqrt(F.sum(log_return * log_return)))
        )
        .filter((F.col("n") >= min_candles) & (F.col("norm") > 0))
        .drop("n")
    )


def normalize_returns(candles: DataFrame, norms: DataFrame) -> DataFrame:
    """Return the non-zero entries of the normalized vectors as ``(product, timestamp, weight)``."""
    nonzero_returns = salted_join(
        candles.filter(F.col("close") != F.col("open")), norms, ["product"], "timestamp"
    )
    return nonzero_returns.select(
        *CANDLE_KEY, (prices.log_return() / F.col("norm")).alias("weight")
    )


def group_by_time_bucket(entries: DataFrame) -> DataFrame:
    """Collect time-ordered ``times`` and ``weights`` arrays per product and time bucket (``slab``)."""
    return (
        entries.groupBy(
            "product", floor_div(F.col("timestamp"), TIME_BUCKET_SECONDS).alias("slab")
        )
        .agg(
            *alias_columns(
                entries=F.sort_array(F.collect_list(F.struct("timestamp", "weight"))),
                energy=F.sum(F.col("weight") * F.col("weight")),
            )
        )
        .withColumns(
            {"times": F.col("entries.timestamp"), "weights": F.col("entries.weight")}
        )
        .drop("entries")
    )
