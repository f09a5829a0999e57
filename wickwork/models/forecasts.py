"""Spread, direction and volume forecasts, each evaluated on held-out candles."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions import prices, times
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.operators.series import PRODUCT_HISTORY, with_lookback
from wickwork.runtime import materialize
from wickwork.schemas import CANDLE_KEY

LOOKBACK_CANDLES = 24

# Number of zero-valued pseudo-observations added to an average to shrink it towards zero.
_SHRINKAGE = 30


@dataclass(frozen=True)
class Forecast:
    """Predicted and actual values, plus evaluation metrics by name (``None`` when there are no rows)."""

    predictions: DataFrame
    scores: dict[str, float | None]


def _dot(features_col: str, coefficients: list[float]) -> Column:
    return sum(
        (F.get(features_col, i) * float(c) for i, c in enumerate(coefficients)),
        F.lit(0.0),
    )


def _mean_errors(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> dict[str, float | None]:
    errors = alias_columns(
        model_error=F.avg(F.abs(predicted - actual)),
        baseline_error=F.avg(F.abs(baseline - actual)),
    )
    return df.agg(*errors).first().asDict()


def forecast_spread(candles: DataFrame, cutoff: int, iterations: int = 2) -> Forecast:
    """Predict the spread of each candle at or after ``cutoff`` from the previous 24 candles.

    All products share one linear model over short and long moving averages of the spread, computed on
    square roots to dampen outliers. A few ``iterations`` of iteratively reweighted least squares (IRLS)
    approximate a least absolute error fit. The baseline predicts the previous spread.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def moving_average(length: int) -> Column:
            return F.pow(
                F.avg(F.sqrt("spread_pct")).over(window.rowsBetween(-length, -1)), 2
            )

        return {
            "x": F.array(
                moving_average(LOOKBACK_CANDLES), moving_average(8), moving_average(3)
            ),
            "previous": F.lag("spread_pct").over(window),
            "complete": F.row_number().over(window) > LOOKBACK_CANDLES,
        }

    spread = F.col("spread_pct")
    is_train = F.col("timestamp") < cutoff
    spreads = candles.select(*CANDLE_KEY, prices.spread_pct().alias("spread_pct"))
    examples = materialize(
        with_lookback(
            spreads, PRODUCT_HISTORY, LOOKBACK_CANDLES, build_features
        ).filter("complete")
    )

    coefficients = [0.5, 0.3, 0.2]
    scale = F.get("x", 0)
    train_df = examples.filter(is_train & (scale > 0)).withColumn(
        "features", array_to_vector(F.col("x"))
    )
    regression = LinearRegression(
        labelCol="spread_pct",
        weightCol="weight",
        fitIntercept=False,
        solver="normal",
        regParam=1e-9,
    )
    if train_df.agg(F.min(spread) < F.max(spread)).first()[0]:
        for _ in range(iterations):
            residual = F.greatest(F.abs(spread - _dot("x", coefficients)), 0.1 * scale)
            coefficients = regression.fit(
                train_df.withColumn("weight", 1 / residual)
            ).coefficients

    holdout_df = examples.filter(~is_train).withColumn(
        "predicted", F.greatest(_dot("x", coefficients), F.lit(0.0))
    )
    scores = _mean_errors(holdout_df, spread, F.col("predicted"), F.col("previous"))
    return Forecast(holdout_df.select(*CANDLE_KEY, spread, "predicted"), scores)


def forecast_direction(candles: DataFrame, cutoff: int) -> Forecast:
    """Predict the probability that each candle at or after ``cutoff`` closes above its open.

    All products share one logistic regression. Its features are the last two returns, scaled by the
    product's rolling mean absolute return, and the recent frequency of zero returns.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-LOOKBACK_CANDLES, -1)
        mean_abs_return = F.avg(F.abs("move")).over(lookback_window)
        lag_1, lag_2 = (F.lag("move", offset).over(window) for offset in (1, 2))
        return {
            "x": F.array(
                *(
                    F.zeroifnull(F.tanh(F.try_divide(log_return, 2 * mean_abs_return)))
                    for log_return in (lag_1, lag_2)
                ),
                (lag_1 == 0).cast("double"),
                F.avg((F.col("move") == 0).cast("double")).over(lookback_window),
            ),
            "complete": F.row_number().over(window) > LOOKBACK_CANDLES,
        }

    went_up = F.col("close") > F.col("open")
    is_train = F.col("timestamp") < cutoff
    returns = candles.select(
        *CANDLE_KEY, *alias_columns(went_up=went_up, move=prices.log_return())
    )
    examples = materialize(
        with_lookback(
            returns, PRODUCT_HISTORY, LOOKBACK_CANDLES, build_features
        ).filter("complete")
    )
    examples = examples.withColumn("label", F.col("went_up").cast("double"))

    log_odds = F.lit(0.0)
    train_df = examples.filter(is_train).withColumn(
        "features", array_to_vector(F.col("x"))
    )
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        # The features are already on the same scale; standardising would inflate the sparse ones.
        model = LogisticRegression(
            regParam=1e-3, standardization=False, tol=1e-4, maxIter=25
        ).fit(train_df)
        log_odds = _dot("x", model.coefficients) + model.intercept

    holdout_df = examples.filter(~is_train).withColumn(
        "probability_up", 1 / (1 + F.exp(-log_odds))
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_up")
    scores = {
        "area_under_roc": (
            None if holdout_df.isEmpty() else evaluator.evaluate(holdout_df)
        )
    }
    return Forecast(holdout_df.select(*CANDLE_KEY, "went_up", "probability_up"), scores)


def forecast_volume(
    candles: DataFrame, horizon: int = 24, min_candles: int = 96
) -> Forecast:
    """Predict the volume of each product's last ``horizon`` candles from its earlier candles.

    Log volume is modelled as a per-product level plus market-wide hourly and weekday/weekend seasonality.
    The level averages the long-run and recent levels, excluding zero-volume candles. The forecast is zero
    if most of a product's recent candles have zero volume. The baseline is the product's mean.
    """
    timestamp = F.col("timestamp")
    log_volume = F.log1p("volume")
    n = F.col("n")
    total = F.col("total")
    slot = times.hour_of_day(timestamp) + 24 * times.is_weekend(timestamp).cast("int")
    volumes = candles.select(*CANDLE_KEY, "volume", slot.alias("slot"))
    boundaries = materialize(_holdout_boundaries(candles, horizon, min_candles))
    volumes_with_boundaries = salted_join(volumes, boundaries, ["product"], "timestamp")

    # Pre-aggregate the training data to at most 192 rows per product.
    flag_cols = alias_columns(
        recent=timestamp >= F.col("recent_from"), active=F.col("volume") > 0
    )
    slot_stats = materialize(
        volumes_with_boundaries.filter(timestamp < F.col("holdout_from"))
        .groupBy("product", "slot", *flag_cols)
        .agg(*alias_columns(n=F.count("*"), total=F.sum(log_volume)))
    )
    seasonality = F.get(
        F.lit(_estimate_seasonality(slot_stats.filter("active"))), "slot"
    )

    def mean_if(value: Column, condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, value)), F.sum(F.when(condition, n))
        )

    active, recent = F.col("active"), F.col("recent")
    levels = slot_stats.groupBy("product").agg(
        *alias_columns(
            level=(
                mean_if(total - n * seasonality, active)
                + mean_if(total - n * seasonality, active & recent)
            )
            / 2,
            activity=mean_if(n * active.cast("int"), recent),
            baseline=F.sum(total) / F.sum(n),
        )
    )
    predicted_log_volume = F.greatest(
        F.when(F.col("activity") >= 0.5, F.col("level") + seasonality), F.lit(0.0)
    )
    holdout_df = materialize(
        volumes_with_boundaries.filter(timestamp >= F.col("holdout_from"))
        .join(levels, "product")
        .select(
            *CANDLE_KEY,
            "volume",
            F.expm1(predicted_log_volume).alias("predicted_volume"),
            "baseline",
        )
    )
    scores = _mean_errors(
        holdout_df, log_volume, F.log1p("predicted_volume"), F.col("baseline")
    )
    return Forecast(holdout_df.drop("baseline"), scores)


def _holdout_boundaries(
    candles: DataFrame, horizon: int, min_candles: int
) -> DataFrame:
    """Return the start timestamps of the holdout and recent periods for products with enough candles."""
    recency_rank = F.col("age")

    def timestamp_at_rank(rank: int) -> Column:
        return F.max(F.when(recency_rank == rank, F.col("timestamp")))

    newest_first = Window.partitionBy("product").orderBy(F.desc("timestamp"))
    return (
        candles.select(*CANDLE_KEY, F.row_number().over(newest_first).alias("age"))
        .filter(recency_rank <= min_candles)
        .groupBy("product")
        .agg(
            *alias_columns(
                holdout_from=timestamp_at_rank(horizon),
                recent_from=timestamp_at_rank(min_candles),
            )
        )
        .dropna()
    )


def _estimate_seasonality(slot_stats: DataFrame) -> list[float]:
    """Estimate the deviation of log volume from the product mean for each of the 48 time slots."""
    product_window = Window.partitionBy("product")
    deviation = F.col("total") - F.col("n") * F.sum("total").over(
        product_window
    ) / F.sum("n").over(product_window)
    slot_totals = (
        slot_stats.withColumn("excess", deviation)
        .groupBy("slot")
        .agg(F.sum("excess"), F.sum("n"))
        .collect()
    )

    sums, counts = np.zeros((2, 2, 24))
    for slot, total, count in slot_totals:
        sums.flat[slot], counts.flat[slot] = total, count
    hour_effects = sums.sum(axis=0) / (counts.sum(axis=0) + _SHRINKAGE)
    day_type_effects = (sums - counts * hour_effects).sum(axis=1) / (
        counts.sum(axis=1) + _SHRINKAGE
    )
    return np.add.outer(day_type_effects, hour_effects).ravel().tolist()
