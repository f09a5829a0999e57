"""K-means clustering of products by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices
from wickwork.runtime import run_concurrently, materialize


def segment_products(
    candles: DataFrame, num_segments: int = 5, min_candles: int = 24, num_inits: int = 3
) -> DataFrame:
    """Profile each product's volatility, activity and price behaviour, and assign it a k-means ``segment``.

    Runs ``num_inits`` random initialisations and keeps the model with the most non-empty clusters, then lowest cost.
    """
    feature_exprs = {
        "mean_spread_pct": prices.spread_pct(),
        "mean_log_volume": F.log1p("volume"),
        "up_share": (F.col("close") > F.col("open")).cast("double"),
        "flat_share": (F.col("high") == F.col("low")).cast("double"),
    }
    profiles = materialize(
        candles.groupBy("product")
        .agg(
            F.count("*").alias("n"),
            *(F.avg(value).alias(name) for name, value in feature_exprs.items())
        )
        .filter(F.col("n") >= min_candles)
        .drop("n")
    )
    aggregates = (
        F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in feature_exprs
    )
    feature_stats = profiles.agg(*aggregates).first()

    def standardise(name: str) -> Column:
        mean, stddev = feature_stats[name]
        # A negligible standard deviation is floating-point noise from summation order, not real variation.
        has_variance = stddev and stddev > 1e-12 * abs(mean)
        return (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)

    scaled_features = F.array(*map(standardise, feature_exprs))
    num_clusters = (
        profiles.select(scaled_features).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))

    # Initialisation may find only one new centroid per step when a few products are extreme outliers.
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    estimators = (
        KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            predictionCol="segment",
        )
        for seed in range(num_inits)
    )
    models = run_concurrently(
        candles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return max(models, key=_score_model).transform(features_df).drop("features")


def _score_model(model: KMeansModel) -> tuple[int, float]:
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return non_empty_clusters, -model.summary.trainingCost
