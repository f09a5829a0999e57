"""Weighted source mixing that samples whole documents to fill each source's size budget."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.tables import (
    null_safe_key,
    with_surrogate_key,
    with_row_number,
    save,
    unpack_rows,
    join_document_results,
    workspace,
)
from wickwork.llm.words import word_count
from wickwork.operators.frames import alias_columns
from wickwork.runtime import task_count

# The knapsack table has at most twice this many cells; larger budgets are solved in coarser units.
KNAPSACK_CELLS = 2**20

_INITIAL_RESERVE = 4_096


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to the sorted sources, nulls last."""
    ranked = with_row_number(
        documents.select("source").distinct(), "rank", F.col("source").asc_nulls_last()
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        "source",
        F.get(weight_array, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    size_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The total budget, ``budget_share`` times the corpus size, is allocated by ``(source, weight)``. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight. A
    source is repeated for as many full epochs as fit, and :func:`fit_budget` picks how many documents of each
    length fill the remainder. Documents of equal length are selected by a hash of ``seed`` and the id, so the
    result is deterministic.

    Adds ``size`` (words, or the token counts in ``size_column``), ``source_size``, the source's
    ``target``, ``copies``, and ``taken``, which is ``size * copies``.

    Returns one row per input row; rows are separate documents even if their ids are null or equal. Null is
    treated as its own source. Sources without a positive weight get no budget, and duplicate weights are
    summed. Null and empty texts have size 0 and no copies. Long texts are never truncated.
    """
    rows = with_surrogate_key(documents)
    size = (
        word_count(F.col("row.text"))
        if size_column is None
        else F.greatest(F.col("row")[size_column], F.lit(0))
    )
    # Salt each (source, size) group to avoid skew, since one group may be a large part of the corpus.
    sample_hash = F.xxhash64(F.lit(seed), "key")
    n_tasks = task_count(documents.sparkSession)
    salt = F.shiftright(sample_hash, 64 - n_tasks.bit_length())
    with workspace(documents.sparkSession) as materialize:
        doc_sizes = materialize(
            rows.select(
                "key",
                *alias_columns(
                    source=null_safe_key("row.source"),
                    size=size.cast("long"),
                    lane=salt,
                ),
            )
        )
        salted_counts = materialize(doc_sizes.groupBy("source", "size", "lane").count())
        size_counts = salted_counts.groupBy("source", "size").agg(
            F.sum("count").alias("count")
        )
        sources = materialize(_join_source_weights(size_counts, weights))
        targets = sources.withColumn(
            "target", _compute_target_size(sources, budget_share, max_epochs)
        )

        n_preceding = F.sum("count").over(
            Window.partitionBy("source", "size").orderBy("lane")
        ) - F.col("count")
        quotas = salted_counts.join(
            _build_sampling_plan(size_counts.join(targets, "source"), seed),
            ["source", "size"],
        )
        quotas = quotas.withColumn("quota", F.col("quota") - n_preceding)
        rank = F.row_number().over(
            Window.partitionBy("source", "size", "lane").orderBy(sample_hash, "key")
        )
        is_sampled = rank <= F.col("quota")
        copies = F.when(
            F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
        ).otherwise(0)
        with_quotas = doc_sizes.join(quotas, ["source", "size", "lane"])
        results = save(
            with_quotas.select(
                "key", "size", "source_size", "target", copies.alias("copies")
            )
        )
    sampled_size = F.col("size") * F.col("copies")
    return unpack_rows(
        join_document_results(rows, results),
        "size",
        "source_size",
        "target",
        "copies",
        taken=sampled_size,
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, for a total closest to ``budget``.

    Every size is first sampled at the same rate, which preserves the source's length distribution. A
    bounded knapsack fills the remainder. If the fit is not exact, it retries with a larger remainder, up
    to the whole budget or ``KNAPSACK_CELLS``.
    """
    rng = np.random.default_rng(seed)
    total = int(sizes @ counts)
    reserve = _INITIAL_RESERVE
    best = 0 * counts
    offset = rng.random()
    while budget > 0:
        cumulative_quotas = np.floor(
            np.cumsum(counts) * (max(budget - reserve, 0) / total) + offset
        ).astype(np.int64)
        selected = np.minimum(np.diff(cumulative_quotas, prepend=0), counts)
        while sizes @ selected > budget:
            selected[np.argmax(sizes * (selected > 0))] -= 1
        selected += _solve_knapsack(
            sizes, counts - selected, budget - int(sizes @ selected), rng
        )
        best = min(
            best, selected, key=lambda candidate: abs(sizes @ candidate - budget)
        )
        if sizes @ best == budget or reserve >= min(budget, KNAPSACK_CELLS):
            break
        reserve *= 16
    return best


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum, using binary splitting of each count into items of 1, 2, 4 and so on."""
    scale = max(-(-budget // KNAPSACK_CELLS), 1)
    scaled_sizes = (sizes + scale // 2) // scale
    target = budget // scale
    items = []
    for size_index in np.flatnonzero(scaled_sizes):
        remaining = min(counts[size_index], 2 * target // scaled_sizes[size_index])
        quantity = 1
        while remaining:
            items.append((size_index, min(quantity, remaining)))
            remaining = remaining - min(quantity, remaining)
            quantity = 2 * quantity

    reachable = np.arange(2 * target + 1) == 0
    backpointers = np.zeros(2 * target + 1, np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[target]:
            break
        weight = scaled_sizes[items[item_index][0]] * items[item_index][1]
        sums = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
        reachable[sums], backpointers[sums] = True, item_index

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    remaining = sums[np.argmin(abs(sums - target))]
    while remaining:
        size_index, quantity = items[backpointers[remaining]]
        selected[size_index] += quantity
        remaining -= scaled_sizes[size_index] * quantity
    return selected


def _join_source_weights(size_counts: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    return source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _compute_target_size(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Compute each source's target, raising the size per unit weight until uncapped sources fill the budget."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (size_per_weight * weight >= cap)
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))).cast(
            "double"
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return F.least(size_per_weight * weight, cap.cast("double"))
        size_per_weight = next_size_per_weight


def _build_sampling_plan(size_counts: DataFrame, seed: int) -> DataFrame:
    """Compute full ``epochs`` and an extra ``quota`` per source and size. Tasks read counts, not documents."""

    def plan_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        epochs, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(
            source["size"].to_numpy(), source["count"].to_numpy(), remainder, seed
        )
        passthrough_columns = {
            name: source[name] for name in ("source", "size", "source_size", "target")
        }
        return pa.table(
            passthrough_columns
            | {"epochs": np.full(len(quota), epochs), "quota": quota}
        )

    schema = "source string, size long, source_size long, target double, epochs long, quota long"
    return size_counts.groupBy("source").applyInArrow(plan_source, schema)
