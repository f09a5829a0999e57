"""GARCH(1,1) with variance targeting, fitted per product by exhaustive grid search.

In units of the long-run variance, the conditional variance is ``1 + alpha * shock_sum``, where
``shock_sum`` is the sum of past excess squared returns, decayed by ``beta`` per candle. The log likelihood
is additive over candles, so long histories are scored in parallel chunks and the results are summed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.operators.series import PRODUCT_HISTORY, running_sum
from wickwork.runtime import with_size_stats, task_count
from wickwork.schemas import CANDLE_KEY

# The grid covers all multiples of 1 / _GRID_STEPS with alpha + beta < 1.
_GRID_STEPS = 100

# Number of preceding candles each chunk reads as warm-up. Since beta <= 0.98 whenever alpha > 0,
# older candles have a weight under 1e-18, which is below double precision.
_WARM_UP_ROWS = 2_048

# Multiply variances in small batches and take one log per batch; per-row logs would dominate the runtime.
_ROWS_PER_LOGARITHM = 16

_SCORES_SCHEMA = """
    product string, n_candles bigint, variance double, alpha double, beta double, fit double, ahead double
"""


def fit_garch(
    candles: DataFrame, min_candles: int = 100, chunk_rows: int = 4_096
) -> DataFrame:
    """Fit each product's ``alpha`` and ``beta`` by maximum likelihood and forecast its next candle's variance."""
    return_pct = 100 * prices.log_return()
    squared_returns = candles.select(
        *CANDLE_KEY, (return_pct * return_pct).alias("square")
    )
    product_stats = with_size_stats(
        squared_returns.groupBy("product")
        .agg(*alias_columns(n_candles=F.count("*"), variance=F.avg("square")))
        .where((F.col("n_candles") >= min_candles) & (F.col("variance") > 0))
    )
    row_idx = F.col("number") - 1
    n = F.col("n_candles")
    variance = F.col("variance")
    last_chunk = floor_div(F.least(row_idx + _WARM_UP_ROWS, n - 1), chunk_rows)
    numbered_df = running_sum(squared_returns, PRODUCT_HISTORY, number=F.lit(1))

    def score_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _score_chunk(chunk_rows, pdf)

    best_fit = F.max(F.struct("fit", "alpha", "beta", "ahead", n, variance))
    return (
        salted_join(numbered_df, product_stats, ["product"], "timestamp")
        .withColumn(
            "chunk", F.explode(F.sequence(floor_div(row_idx, chunk_rows), last_chunk))
        )
        .drop("timestamp")
        .repartition(task_count(candles.sparkSession), "product", "chunk")
        .groupBy("product", "chunk")
        .applyInPandas(score_group, _SCORES_SCHEMA)
        .groupBy("product", n, "alpha", "beta")
        .agg(
            *alias_columns(
                fit=F.sum("fit"), ahead=F.sum("ahead"), variance=F.max(variance)
            )
        )
        .groupBy("product")
        .agg(best_fit.alias("best"))
        .select("product", "best.*")
        .select(
            "product",
            n,
            variance.alias("long_run_variance"),
            "alpha",
            "beta",
            (F.col("fit") - 0.5 * n * F.log(variance)).alias("log_likelihood"),
            (F.col("ahead") * variance).alias("next_variance"),
        )
    )


def _score_chunk(chunk_rows: int, pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute one chunk's contribution to the log likelihood and the forecast at every grid point."""
    pdf = pdf.sort_values("number")
    first_row = pdf.iloc[0]
    scaled_squares = pdf["square"].to_numpy() / first_row["variance"]
    warm_up_rows = first_row["chunk"] * chunk_rows - (first_row["number"] - 1)
    is_last_chunk = pdf["number"].iloc[-1] == first_row["n_candles"]

    grid = np.arange(_GRID_STEPS) / _GRID_STEPS
    shock_sums = np.zeros((len(pdf) + 1, _GRID_STEPS))
    for step, shock in enumerate(scaled_squares - 1):
        shock_sums[step + 1] = grid * shock_sums[step] + shock

    beta_idx, alpha_idx = np.nonzero(
        np.add.outer(np.arange(_GRID_STEPS), np.arange(_GRID_STEPS)) < _GRID_STEPS
    )
    alpha = grid[alpha_idx]
    alphas_per_beta = np.bincount(beta_idx)
    loss = 0.0
    for start in range(warm_up_rows, len(pdf), _ROWS_PER_LOGARITHM):
        batch_slice = slice(start, min(start + _ROWS_PER_LOGARITHM, len(pdf)))
        variances = np.repeat(shock_sums[batch_slice], alphas_per_beta, axis=1)
        variances *= alpha
        variances += 1
        loss += np.log(variances.prod(axis=0))
        loss += scaled_squares[batch_slice] @ np.reciprocal(variances, out=variances)

    forecast = (1 + alpha * shock_sums[-1, beta_idx]) * is_last_chunk
    scores = {
        "alpha": alpha,
        "beta": grid[beta_idx],
        "fit": -0.5 * loss,
        "ahead": forecast,
    }
    if first_row["n_candles"] <= chunk_rows:
        scores = {
            name: values[[scores["fit"].argmax()]] for name, values in scores.items()
        }
    return pd.DataFrame(
        {
            **{name: first_row[name] for name in ("product", "n_candles", "variance")},
            **scores,
        }
    )
