"""Market analytics: benchmark betas, pairwise correlations, principal components and indices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.config import DAY, USD, HOUR
from wickwork.functions import prices
from wickwork.operators.frames import SMALL_SALT_COUNT, alias_columns, salted_join
from wickwork.operators.panel import pairwise_moments, product_array
from wickwork.operators.series import (
    PRODUCT_HISTORY,
    SeriesSpec,
    running_sum,
    with_previous,
)
from wickwork.runtime import materialize, with_size_stats
from wickwork.schemas import CANDLE_KEY

MIN_SHARED_TIMESTAMPS = 24


def betas(
    candles: DataFrame, benchmark: str, min_shared: int = MIN_SHARED_TIMESTAMPS
) -> DataFrame:
    """Compute each product's beta and correlation to the benchmark, using returns at shared timestamps."""
    returns = candles.select(*CANDLE_KEY, prices.simple_return().alias("own"))
    benchmark_returns = returns.filter(F.col("product") == benchmark).select(
        "timestamp", F.col("own").alias("x")
    )
    x = F.col("x")
    y = F.when(x.isNotNull(), F.col("own"))
    is_estimable = (
        (F.count(x) >= min_shared) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    covariance = F.when(is_estimable, F.covar_pop(x, y))
    return (
        salted_join(
            returns,
            with_size_stats(benchmark_returns),
            ["timestamp"],
            "product",
            "left",
            SMALL_SALT_COUNT,
        )
        .groupBy("product")
        .agg(
            *alias_columns(
                n_shared=F.count(x),
                beta=F.try_divide(covariance, F.covar_pop(x, x)),
                correlation=F.try_divide(
                    covariance, F.sqrt(F.covar_pop(x, x) * F.covar_pop(y, y))
                ),
            )
        )
    )


def correlations(
    candles: DataFrame,
    products: DataFrame,
    top_n: int = 50,
    currency: str = USD,
    min_shared: int = MIN_SHARED_TIMESTAMPS,
) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` products quoted in ``currency``, ranked by turnover."""
    top_products = (
        candles.groupBy("product")
        .agg(F.sum(F.col("volume") * F.col("close")).alias("turnover"))
        .join(products.filter(F.col("quote_asset") == currency), "product", "left_semi")
        .orderBy(F.desc("turnover"), "product")
        .take(top_n)
    )
    product_ids = sorted(row.product for row in top_products)
    product_lookup = product_array(product_ids)
    correlation = F.try_divide("cross", F.sqrt(F.col("squares_a") * F.col("squares_b")))
    return (
        pairwise_moments(candles, product_ids, prices.simple_return())
        .filter(F.col("a") < F.col("b"))
        .select(
            *alias_columns(
                product_a=F.get(product_lookup, "a"),
                product_b=F.get(product_lookup, "b"),
                n_shared=F.col("n"),
                correlation=F.when(
                    (F.col("n") >= min_shared) & F.col("both_vary"), correlation
                ),
            )
        )
    )


def compute_principal_components(
    candles: DataFrame, num_components: int = 3, top_n: int = 50
) -> DataFrame:
    """Run PCA on the standardised log returns of the ``top_n`` products with the longest histories.

    Executors aggregate the candles into a ``top_n`` by ``top_n`` matrix; only that is decomposed on the driver.
    """
    log_return = prices.log_return()
    top_products = (
        candles.groupBy("product")
        .agg(
            *alias_columns(n=F.count("*"), varies=F.min(log_return) < F.max(log_return))
        )
        .filter("varies")
        .orderBy(F.desc("n"), "product")
        .take(top_n)
    )
    product_ids = [row.product for row in top_products]
    moments = {
        (row.a, row.b): row
        for row in pairwise_moments(candles, product_ids, log_return).collect()
    }

    gram = np.zeros((len(product_ids), len(product_ids)))
    for (a, b), pair in moments.items():
        if pair.n:
            moments_a = moments[a, a]
            moments_b = moments[b, b]
            mean_correction = (pair.mean_a - moments_a.mean_a) * (
                pair.mean_b - moments_b.mean_a
            )
            scale = np.sqrt(moments_a.cross / moments_a.n) * np.sqrt(
                moments_b.cross / moments_b.n
            )
            gram[a, b] = gram[b, a] = (pair.cross + pair.n * mean_correction) / scale

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor, index in enumerate(np.argsort(-eigenvalues)[:num_components], start=1):
        loadings = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        variance_share = float(eigenvalues[index] / eigenvalues.sum())
        rows += [
            (factor, product, float(loading), variance_share)
            for product, loading in zip(product_ids, loadings)
        ]
    schema = "factor int, product string, loading double, variance_share double"
    return candles.sparkSession.createDataFrame(rows, schema)


def equal_weight_index(
    candles: DataFrame, products: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an hourly index per quote asset by compounding the mean close-to-close ratio of its products."""
    timestamp = F.col("timestamp")
    close = F.col("close")
    prev_close = F.col("before")
    hourly_closes = candles.filter(timestamp % HOUR == 0).select(*CANDLE_KEY, close)
    lagged_closes = with_previous(
        hourly_closes, PRODUCT_HISTORY, before="close", since="timestamp"
    )
    constituents = lagged_closes.filter(timestamp - F.col("since") == HOUR)
    hourly_stats = materialize(
        salted_join(constituents, products, ["product"], "timestamp")
        .groupBy("quote_asset", timestamp)
        .agg(
            *alias_columns(
                n_members=F.count("*"),
                n_up=F.count_if(close > prev_close),
                n_down=F.count_if(close < prev_close),
                mean_ratio=F.avg(close / prev_close),
            )
        )
    )
    quote_series = SeriesSpec(("quote_asset",), ("timestamp",), 365 * DAY)
    log_index = running_sum(hourly_stats, quote_series, index_level=F.log("mean_ratio"))
    return log_index.withColumn("index_level", base_level * F.exp("index_level"))
