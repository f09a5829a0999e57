"""Anomaly scoring of candles against a per-product baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.runtime import with_size_stats
from wickwork.schemas import CANDLE_KEY

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
THRESHOLD = 16.27

# Added to each variance to keep the covariance matrix invertible when a feature is constant.
_RIDGE = 1e-8


def anomaly_scores(
    candles: DataFrame, cutoff: int, min_candles: int = 48, threshold: float = THRESHOLD
) -> DataFrame:
    """Score candles at or after ``cutoff`` by squared Mahalanobis distance from their product's training data.

    The features are log return ``x``, log range ``y`` and log volume ``z``. Each is residualised against
    the preceding ones (an LDL factorisation of the covariance matrix), which reduces the distance to a
    sum of three squares.
    """
    features = candles.select(
        *CANDLE_KEY,
        *alias_columns(
            x=prices.log_return(), y=prices.log_range(), z=F.log1p("volume")
        ),
    )
    is_train = F.col("timestamp") < cutoff
    xx, xy, xz, yy, yz, zz = map(F.col, ("xx", "xy", "xz", "yy", "yz", "zz"))
    models = with_size_stats(
        features.filter(is_train)
        .groupBy("product")
        .agg(
            F.count("*").alias("n"),
            *(F.avg(name).alias(f"mean_{name}") for name in "xyz"),
            *((F.var_samp(name) + _RIDGE).alias(name * 2) for name in "xyz"),
            *(F.covar_samp(*pair).alias(pair) for pair in ("xy", "xz", "yz")),
        )
        .filter(F.col("n") >= min_candles)
        .withColumns(
            {"yy": yy - xy * xy / xx, "yz": yz - xy * xz / xx, "zz": zz - xz * xz / xx}
        )
        .withColumn("zz", zz - yz * yz / yy)
    )

    x, y, z = (F.col(name) - F.col(f"mean_{name}") for name in "xyz")
    y_residual = y - x * xy / xx
    z_residual = z - x * xz / xx - y_residual * yz / yy
    score = x * x / xx + y_residual * y_residual / yy + z_residual * z_residual / zz
    return (
        salted_join(features.filter(~is_train), models, ["product"], "timestamp")
        .select(*CANDLE_KEY, score.alias("score"))
        .withColumn("anomalous", F.col("score") > threshold)
    )
