"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    alias_columns,
    salted_join,
    union_all,
)
from wickwork.runtime import materialize, rolling_materializer

# Number of completed BFS levels to compact into one table, to keep query plans small.
_LEVELS_PER_TABLE = 32


def breadth_first_search(
    roots: DataFrame, node_col: str, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return every node reachable from ``roots`` in an undirected graph, with its distance in ``hops``.

    ``expand(frontier)`` returns one row per neighbour of the frontier, with the columns of ``roots``. A
    visited neighbour must be in the current or previous level, so only those two are checked.
    """
    levels = [roots.withColumn("hops", F.lit(0))]
    recent_levels, hops = [roots], 0
    while True:
        hops += 1
        frontier = materialize(
            expand(recent_levels[-1]).join(
                union_all(recent_levels).select(node_col), node_col, "left_anti"
            )
        )
        if frontier.isEmpty():
            return union_all(levels)
        recent_levels = [recent_levels[-1], frontier]
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if len(levels) == _LEVELS_PER_TABLE:
            levels = [materialize(union_all(levels))]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has columns ``a`` and ``b``. Alternating the large-star and small-star steps (Kiveris
    et al., 2014) takes a logarithmic number of iterations even on long chains, and never adds edges.
    """
    endpoints = alias_columns(node=F.greatest("a", "b"), root=F.least("a", "b"))
    checkpoint = rolling_materializer()
    directed_edges = checkpoint(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_join(
        edges.withColumnRenamed("root", "via"),
        min_roots,
        ["via"],
        "node",
        "left",
        SMALL_SALT_COUNT,
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_roots, ["node"], "root", salts=SMALL_SALT_COUNT)
    return joined.select(
        *alias_columns(node=source_node, root=F.col("lowest"))
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    has_extra_edges = F.bool_or(F.col("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
