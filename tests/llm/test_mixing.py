from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    collect_sorted,
    read_sorted_rows,
)
from wickwork.llm.mixing import fit_budget, mix_sources, assign_cyclic_weights
from wickwork.llm.queries import source_mix


def sum_sampled_by_source(rows: list[dict]) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["taken"]
    return totals


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 9_000), st.integers(1, 4), min_size=1, max_size=6),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget, subset_sums = int(fraction * (sizes @ counts)), {0}
    for size in np.repeat(sizes, counts):
        subset_sums |= {total + size for total in subset_sums}
    sampled_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= sampled_counts) & (sampled_counts <= counts)).all()
    assert abs(sizes @ sampled_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_fit_budget_meets_trillion_scale_budget_and_preserves_length_distribution():
    sizes = np.arange(1, 20_001)
    counts = np.full(20_000, 50_000)
    sampled_counts = fit_budget(sizes, counts, 3 * 10**12 + 7)
    assert sizes @ sampled_counts == 3 * 10**12 + 7
    assert np.abs(sampled_counts / counts - 0.3).mean() < 0.001


def test_fit_budget_handles_documents_larger_than_knapsack_table():
    sizes = np.array([3, 10**9, 4 * 10**9])
    counts = np.array([2, 3, 1])
    assert abs(sizes @ fit_budget(sizes, counts, 2 * 10**9) - 2 * 10**9) <= 6


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 100, "a": 400, "é": 700, "\U0001f600": 0, None: 800}
    rows = [
        (f"{'w ' * 10 if size else ''}", source)
        for source, size in sizes.items()
        for _ in range(size // 10 or 1)
    ]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", source) for n, (text, source) in enumerate(rows)],
    )
    mixed_rows = collect_sorted(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    )
    targets = {"B": 200, "a": 800, "é": 2000 / 3, "\U0001f600": 0, None: 4000 / 3}
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        targets
    )
    assert sum_sampled_by_source(mixed_rows) == Counter(
        {"B": 200, "a": 800, "é": 670, None: 1330}
    )


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    docs_df = create_documents_df(spark, ["one two"] * 3_000)
    weights_df = assign_cyclic_weights(docs_df, [1])
    runs = ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    baseline, repartitioned, reseeded = (
        [
            row["copies"]
            for row in collect_sorted(mix_sources(df, weights_df, seed=seed))
        ]
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded
    assert Counter(baseline) == Counter(reseeded) == {1: 1_500, 2: 1_500}


def test_handles_custom_size_column_and_missing_weights(spark):
    rows = [
        (1, None, "en", "a", 10),
        (2, None, "en", "a", None),
        (3, None, "en", "b", 10),
        (4, None, "en", "c", 10),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", None)], "source string, weight double"
    )
    mixed_rows = collect_sorted(
        mix_sources(
            create_df(spark, DOCUMENTS_SCHEMA, rows), weights_df, size_column="n_chars"
        )
    )
    assert [row["taken"] for row in mixed_rows] == [20, 0, 0, 0]


def test_size_equals_word_count_for_edge_case_texts(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    mixed_rows = collect_sorted(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
    )
    assert [row["size"] for row in mixed_rows] == [
        len(brute_force.split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_query_meets_source_targets_on_sample_data(spark, sample_folder):
    rows = read_sorted_rows(sample_folder, "documents")
    mixed_rows = [
        row | result
        for row, result in zip(
            rows, collect_sorted(source_mix(spark, sample_folder)), strict=True
        )
    ]
    targets = {row["source"]: row["target"] for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(brute_force.split_words(row["text"])) for row in rows)
    )
    assert all(
        row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"]
        for row in mixed_rows
    )
    assert dict(sum_sampled_by_source(mixed_rows)) == pytest.approx(targets, rel=1e-3)
