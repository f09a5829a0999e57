"""Exact clustering of co-moving products.

A single missed edge can split a connected component, so approximate hashing is unsuitable. Products are
partitioned into tiles, and two tiles are compared by matrix multiplication. Each comparison emits only a
spanning forest of its edges, so the output stays small even if one component contains most products.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.analytics.return_vectors import (
    find_comparable_products,
    group_by_time_bucket,
    normalize_returns,
)
from wickwork.config import HOUR
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import SMALL_SALT_COUNT, alias_columns, salted_join
from wickwork.operators.graph import connected_components
from wickwork.operators.series import cumulative_window
from wickwork.runtime import materialize, with_size_stats, task_count

_MIN_TILES = 4
_PERIOD = 6 * HOUR
_TIMESTAMPS_PER_MATRIX = 2_048


def find_comoving_products(
    candles: DataFrame, threshold: float = 0.8, max_tile: int = 2_000
) -> DataFrame:
    """Group comparable products into connected components, linking pairs with cosine similarity >= ``threshold``."""
    norms = materialize(find_comparable_products(candles))
    tile_size = min(max_tile, norms.count() // _MIN_TILES + 1)
    shared_times = with_size_stats(
        candles.groupBy("timestamp").count().where(F.col("count") > 1)
    )
    bucketed_returns = materialize(
        group_by_time_bucket(
            normalize_returns(candles, norms).join(
                shared_times, "timestamp", "left_semi"
            )
        )
    )
    tile_assignments = plan_tile_comparisons(bucketed_returns, threshold, tile_size)

    tile_pair_cols = ["tile_a", "tile_b"]
    edges = (
        salted_join(
            bucketed_returns,
            tile_assignments,
            ["product"],
            "slab",
            salts=SMALL_SALT_COUNT,
        )
        .select("product", "tile", "slab", "times", "weights", F.inline("comparisons"))
        .repartition(task_count(candles.sparkSession), *tile_pair_cols)
        .sortWithinPartitions(*tile_pair_cols, "slab")
        .mapInPandas(partial(_link_tiles, threshold), "a string, b string")
    )
    roots = connected_components(edges).withColumnRenamed("node", "product")
    members = norms.join(roots, "product", "left").withColumn(
        "group_id", F.coalesce("root", "product")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = salted_join(
        members, group_sizes, ["group_id"], "product", salts=SMALL_SALT_COUNT
    )
    return members_with_size.select("product", "group_id", "group_size")


def plan_tile_comparisons(
    bucketed_returns: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Assign each product a ``tile`` and list the ``comparisons`` involving that tile.

    By Cauchy-Schwarz, a product can only match one whose history starts while at least ``threshold ** 2``
    of its own sum of squared returns remains; ``reach`` is the last period where this holds. The bound
    prunes even histories that end together, if their lengths differ enough. Tiles are filled in start
    order, so a tile is never compared with tiles that start after the maximum ``reach`` of its members.
    """
    remaining_energy = F.sum("energy").over(
        cumulative_window(Window.partitionBy("product").orderBy(F.desc("period")))
    )
    spans = materialize(
        bucketed_returns.select("product", F.inline(F.arrays_zip("times", "weights")))
        .groupBy("product", floor_div(F.col("times"), _PERIOD).alias("period"))
        .agg(F.sum(F.col("weights") * F.col("weights")).alias("energy"))
        .withColumn("to_come", remaining_energy)
        .where(F.col("to_come") >= threshold**2 - 1e-9)
        .groupBy("product")
        .agg(*alias_columns(begins=F.min("period"), reach=F.max("period")))
    )
    # The unpartitioned window sees one row per period, regardless of the number of products.
    period_offsets = (
        spans.select(F.posexplode(F.array("begins", "reach")).alias("kind", "period"))
        .groupBy("period")
        .agg(F.count_if(F.col("kind") == 0).alias("new"))
        .withColumn(
            "last_seat",
            F.sum("new").over(cumulative_window(Window.orderBy("period"))) - 1,
        )
    )
    position = F.col("last_seat") - F.pmod(F.xxhash64("product"), F.col("new"))
    spans_with_offsets = salted_join(
        spans,
        period_offsets.withColumnRenamed("period", "begins"),
        ["begins"],
        "product",
    )
    tiles = materialize(
        spans_with_offsets.select(
            "product", "reach", floor_div(position, tile_size).alias("tile")
        )
    )

    candidate_tile = F.explode(
        F.sequence("tile_a", floor_div(F.col("last_seat"), tile_size))
    )
    comparisons = (
        tiles.groupBy(F.col("tile").alias("tile_a"))
        .agg(F.max("reach").alias("period"))
        .join(period_offsets, "period")
        .withColumn("tile_b", candidate_tile)
        .withColumn("tile", F.explode(F.array_distinct(F.array("tile_a", "tile_b"))))
        .groupBy("tile")
        .agg(F.collect_list(F.struct("tile_a", "tile_b")).alias("comparisons"))
    )
    return tiles.join(comparisons, "tile").drop("reach")


def _link_tiles(
    threshold: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield a spanning forest of the similarity graph for each tile pair.

    Similarities are accumulated per time bucket to avoid holding a product's full history in memory.
    """
    segments = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    for (tile_a, tile_b), pair_segments in groupby(
        segments, attrgetter("tile_a", "tile_b")
    ):
        row_index: dict[str, int] = {}
        col_index: dict[str, int] = {}
        similarity = np.zeros((0, 0))
        for _, bucket in groupby(pair_segments, attrgetter("slab")):
            bucket = list(bucket)
            left, right = (
                [segment for segment in bucket if segment.tile == tile]
                for tile in (tile_a, tile_b)
            )
            if left and right:
                indices = np.ix_(
                    _assign_product_indices(left, row_index),
                    _assign_product_indices(right, col_index),
                )
                padding = np.subtract(
                    (len(row_index), len(col_index)), similarity.shape
                )
                similarity = np.pad(similarity, [(0, width) for width in padding])
                similarity[indices] += _dot_products(left, right)

        product_ids = np.array([*row_index, *col_index], dtype=object)
        edge_rows, edge_cols = np.nonzero(similarity >= threshold)
        roots = _find_component_roots(
            len(product_ids), edge_rows, edge_cols + len(row_index)
        )
        forest = pd.DataFrame({"a": product_ids, "b": product_ids[roots]})
        yield forest[forest["a"] != forest["b"]]


def _assign_product_indices(
    segments: Iterable, product_index: dict[str, int]
) -> list[int]:
    return [
        product_index.setdefault(segment.product, len(product_index))
        for segment in segments
    ]


def _dot_products(left: list, right: list) -> np.ndarray:
    def to_dense_matrix(segments: list, times: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(segments), len(times)))
        for row, segment in zip(matrix, segments):
            indices = np.minimum(
                np.searchsorted(segment.times, times), len(segment.times) - 1
            )
            row[:] = np.where(
                segment.times[indices] == times, segment.weights[indices], 0.0
            )
        return matrix

    shared_times = np.intersect1d(
        *(np.concatenate([segment.times for segment in side]) for side in (left, right))
    )
    dot_products = np.zeros((len(left), len(right)))
    for offset in range(0, len(shared_times), _TIMESTAMPS_PER_MATRIX):
        times = shared_times[offset : offset + _TIMESTAMPS_PER_MATRIX]
        dot_products += to_dense_matrix(left, times) @ to_dense_matrix(right, times).T
    return dot_products


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
