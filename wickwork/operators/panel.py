"""Pairwise statistics for a short list of products, computed over each pair's shared timestamps."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.frames import alias_columns

MAX_PRODUCTS = 1_000

_MOMENTS_SCHEMA = """
    a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double,
    cross double, min_a double, max_a double, min_b double, max_b double
"""


def pairwise_moments(
    rows: DataFrame, products: Sequence[str], value: Column
) -> DataFrame:
    """Compute the moments of ``value`` at shared timestamps for each index pair ``a <= b`` in ``products``.

    Returns the count ``n``, both means, the centred sums ``squares_a``, ``squares_b`` and ``cross``,
    and a ``both_vary`` flag. Rows are aligned by timestamp and each batch of timestamps is reduced
    with vectorized operations, which avoids generating a row per pair and timestamp.
    """
    if len(products) > MAX_PRODUCTS:
        raise ValueError(f"a panel holds at most {MAX_PRODUCTS} products")
    position = F.array_position(product_array(products), F.col("product")) - 1
    cells = F.collect_list(F.struct(position.alias("position"), value.alias("value")))
    partials = (
        rows.where(F.col("product").isin(list(products)))
        .groupBy("timestamp")
        .agg(cells.alias("cells"))
        .select("cells.position", "cells.value")
        .mapInPandas(partial(_batch_moments, len(products)), _MOMENTS_SCHEMA)
    )

    # Merge batch moments around the overall means (Chan et al., 1979) to avoid losing precision.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    overall_means = {
        f"overall_{side}": F.try_divide(
            F.sum(n * F.col(f"mean_{side}")).over(pair_window),
            F.sum(n).over(pair_window),
        )
        for side in "ab"
    }
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"overall_{side}") for side in "ab"
    )
    return (
        partials.withColumns(overall_means)
        .groupBy("a", "b")
        .agg(
            *alias_columns(
                n=F.sum(n),
                mean_a=F.max("overall_a"),
                mean_b=F.max("overall_b"),
                squares_a=F.sum(F.col("squares_a") + n * delta_a * delta_a),
                squares_b=F.sum(F.col("squares_b") + n * delta_b * delta_b),
                cross=F.sum(F.col("cross") + n * delta_a * delta_b),
                both_vary=(F.min("min_a") < F.max("max_a"))
                & (F.min("min_b") < F.max("max_b")),
            )
        )
    )


def product_array(products: Sequence[str]) -> Column:
    return F.lit(list(products)).cast("array<string>")


def _batch_moments(
    width: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        panel = np.full((len(batch), width), np.nan)
        row_indices = np.repeat(np.arange(len(batch)), batch["position"].map(len))
        panel[row_indices, np.concatenate(batch["position"].to_list())] = (
            np.concatenate(batch["value"].to_list())
        )
        partials = [_column_moments(a, panel) for a in range(width)]
        yield pd.DataFrame(
            {
                name: np.concatenate([moments[name] for moments in partials])
                for name in partials[0]
            }
        )


def _column_moments(a: int, panel: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moments of column ``a`` paired with itself and with each later column."""
    subpanel = panel[~np.isnan(panel[:, a]), a:]
    valid_mask = ~np.isnan(subpanel)
    n = valid_mask.sum(axis=0)
    moments = {"a": np.full(len(n), a), "b": np.arange(a, panel.shape[1]), "n": n}
    centred = {}
    for side, values in {
        "a": np.broadcast_to(subpanel[:, :1], subpanel.shape),
        "b": subpanel,
    }.items():
        mean = values.sum(axis=0, where=valid_mask) / np.maximum(n, 1)
        centred[side] = np.where(valid_mask, values - mean, 0.0)
        moments[f"mean_{side}"] = mean
        moments[f"squares_{side}"] = np.square(centred[side]).sum(axis=0)
        moments[f"min_{side}"] = values.min(axis=0, where=valid_mask, initial=np.inf)
        moments[f"max_{side}"] = values.max(axis=0, where=valid_mask, initial=-np.inf)
    return {**moments, "cross": (centred["a"] * centred["b"]).sum(axis=0)}
