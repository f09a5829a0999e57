"""Compare sketch, hashing and matrix results with brute-force pandas implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import START, create_df, collect_sorted_rows
from wickwork.analytics import currency, queries, summaries
from wickwork.analytics.comovement import find_comoving_products, plan_tile_comparisons
from wickwork.analytics.return_vectors import (
    find_comparable_products,
    group_by_time_bucket,
    normalize_returns,
)
from wickwork.analytics.similar_pairs import (
    Hashing,
    _find_candidate_pairs,
    find_similar_pairs,
)
from wickwork.config import DAY, HOUR
from wickwork.operators import cleaning
from wickwork.quality.feed import revision_history
from wickwork.quality.queries import approx_distinct_candles
from wickwork.schemas import PRODUCTS_SCHEMA, STORED_CANDLES_SCHEMA
from wickwork.sources.market_data import MarketData


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def log_returns(candles: pd.DataFrame) -> pd.DataFrame:
    returns = candles.assign(value=np.log(candles["close"] / candles["open"]))
    return returns.pivot(index="timestamp", columns="product", values="value")


def compute_exact_pairs(candles: pd.DataFrame) -> dict[tuple[str, str], float]:
    returns = log_returns(candles)
    returns = returns.loc[
        :, (returns.count() >= 48) & (returns.abs().sum() > 0)
    ].fillna(0)
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    similarities = unit_vectors.T @ unit_vectors
    return {
        (a, b): similarities[a][b]
        for a in unit_vectors
        for b in unit_vectors
        if a < b and similarities[a][b] >= 0.8
    }


def assert_high_recall(result_df, candles):
    expected = compute_exact_pairs(candles)
    actual = {(a, b): similarity for a, b, similarity in collect_sorted_rows(result_df)}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= int(0.95 * len(expected))


def test_spread_quantiles_are_within_rank_tolerance(spark, folder):
    candles = pd.read_parquet(f"{folder}/stored_candles.parquet")
    spreads = (
        (candles["high"] - candles["low"]) / ((candles["high"] + candles["low"]) / 2)
    ) * 100
    rows = queries.approx_spread_quantiles(spark, folder).collect()
    assert len(rows) == candles["product"].nunique() + 1
    for row in rows:
        group_spreads = (
            spreads
            if row.scope == "market"
            else spreads[candles["product"] == row.product]
        )
        assert row.n_candles == len(group_spreads)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (group_spreads < estimate).sum() <= (quantile + 0.002) * len(
                group_spreads
            )
            assert (group_spreads <= estimate).sum() >= (quantile - 0.002) * len(
                group_spreads
            )


def test_distinct_estimates_are_within_five_percent(spark, folder):
    valid_candles = cleaning.valid_candles(
        MarketData(spark, folder).raw_candles
    ).toPandas()
    days = valid_candles["fetched_at"].dt.date
    keys = valid_candles[["product", "timestamp"]]
    rows = collect_sorted_rows(approx_distinct_candles(spark, folder))
    assert [row[:2] for row in rows] == sorted(days.value_counts().items())
    for day, _, *estimates in rows:
        key_subsets = [
            keys[days == day][["product"]],
            keys[days == day],
            keys[days <= day],
        ]
        assert estimates == pytest.approx(
            [len(subset.drop_duplicates()) for subset in key_subsets], rel=0.05, abs=2
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 99 = 1 THEN 'busy' WHEN id % 240 = 2 THEN 'mild' END"
    trades_df = spark.range(120_000).selectExpr(
        f"coalesce({product_expr}, string(id)) AS product",
        "TIMESTAMP_NTZ '2025-11-17 23:59:59' AS received_at",
    )
    actual = dict(
        collect_sorted_rows(
            summaries.busiest_products(trades_df), "product", "estimated_rows"
        )
    )
    assert actual == pytest.approx({"hot": 40_000, "busy": 1_213}, abs=120)


def test_busiest_products_match_exact_counts(spark, folder):
    trades = pd.read_parquet(f"{folder}/trades.parquet")
    counts = trades.groupby([trades["received_at"].dt.date, "product"]).size()
    totals = counts.groupby(level=0).transform("sum")
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_busiest_products(spark, folder))
    }
    required, allowed = (
        set(counts.index[counts >= share * totals]) for share in (0.01, 0.005)
    )
    assert required <= set(actual) <= allowed
    assert actual == {key: (counts[key], totals[key]) for key in actual}


def test_factors_are_the_leading_eigenvectors(spark, folder):
    returns = log_returns(pd.read_parquet(f"{folder}/stored_candles.parquet"))
    non_constant_products = returns.columns[returns.min() < returns.max()]
    returns = returns[
        sorted(
            sorted(
                non_constant_products, key=lambda name: (-returns[name].count(), name)
            )[:50]
        )
    ]
    standardized = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0)
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)

    actual = (
        queries.market_factors(spark, folder)
        .toPandas()
        .set_index(["factor", "product"])
    )
    assert len(actual) == 3 * returns.shape[1]
    for index, component in enumerate(components[:3]):
        factor = actual.loc[index + 1].loc[returns.columns]
        expected_loadings = component * np.sign(max(component, key=abs))
        assert list(factor["loading"]) == pytest.approx(expected_loadings, abs=1e-8)
        assert factor["variance_share"].max() == pytest.approx(
            singular_values[index] ** 2 / (singular_values**2).sum()
        )


def test_similar_pairs_query_has_high_recall(spark, folder):
    candles = pd.read_parquet(f"{folder}/stored_candles.parquet")
    assert_high_recall(queries.similar_product_pairs(spark, folder), candles)


@pytest.fixture(scope="module")
def related(spark):
    """Return candles for a multi-year chain of overlapping series, a near-duplicate cluster and independent products."""
    rng = Random(9)

    def generate_returns(length):
        return [rng.choice([-0.01, 0.01]) for _ in range(length)]

    chain_returns = generate_returns(400)
    cluster_returns = generate_returns(60)
    histories = {
        f"chain {n:02}": list(enumerate(chain_returns))[10 * n : 10 * n + 60]
        for n in range(30)
    }
    for n in range(40):
        histories[f"crowd {n:02}"] = [
            (day, log_return + rng.gauss(0, 0.0045))
            for day, log_return in enumerate(cluster_returns)
        ]
        histories[f"alone {n:02}"] = list(enumerate(generate_returns(60), 7 * n))
    rows = [
        (product, START + 3 * day * DAY, 1.0, 2.0, 0.5, float(np.exp(log_return)), 1.0)
        for product, history in histories.items()
        for day, log_return in history
    ]
    return create_df(spark, STORED_CANDLES_SCHEMA, rows)


def test_pairs_near_the_threshold_are_found_in_split_buckets(related):
    assert_high_recall(find_similar_pairs(related, lane_size=4), related.toPandas())


def test_groups_are_transitive_across_tiles_and_years(related):
    groups_df = (
        find_comoving_products(related, max_tile=8)
        .select("group_id", "group_size")
        .distinct()
    )
    assert collect_sorted_rows(groups_df) == [
        (f"alone {n:02}", 1) for n in range(40)
    ] + [("chain 00", 30), ("crowd 00", 40)]


@pytest.mark.parametrize("products", [490, 490_000, 10**7, 10**9])
def test_false_negative_rate_is_stable_across_product_counts(products):
    rng = np.random.default_rng(3)
    hashing = Hashing.plan(products, 0.8, 0.005)
    bit_mismatches = (
        rng.random((hashing.bits, 16_000), np.float32) < np.arccos(0.8) / np.pi
    )
    packed_mismatches = np.packbits(bit_mismatches, axis=1)
    all_bands_differ = 255
    for _ in range(hashing.bands):
        all_bands_differ &= np.bitwise_or.reduce(
            packed_mismatches[
                rng.choice(hashing.bits, hashing.band_bits, replace=False)
            ]
        )
    false_negatives = np.unpackbits(all_bands_differ) | (
        bit_mismatches.sum(axis=0) > hashing.max_distance
    )
    assert false_negatives.mean() == pytest.approx(0.004, abs=0.002)


def test_shuffle_volume_per_signature_does_not_grow_with_product_count():
    small_plan, large_plan = (
        Hashing.plan(n_products, 0.8, 0.005) for n_products in (5_000, 500_000)
    )
    assert large_plan.bands * large_plan.bits <= small_plan.bands * small_plan.bits


def test_bucket_spanning_multiple_matrices_yields_all_pairs(spark):
    hashing = Hashing(bits=2_048, band_bits=8, bands=1, max_distance=0)
    rng = Random(4)
    signatures = [rng.randbytes(256) for _ in range(1_200)]
    rows = [
        (f"{side} {n:04}", signature, [0])
        for side in "ab"
        for n, signature in enumerate(signatures)
    ]
    signatures_df = spark.createDataFrame(
        rows, "product string, signature binary, keys array<bigint>"
    )
    for lane_size in (10_000, 1_200):
        assert collect_sorted_rows(
            _find_candidate_pairs(signatures_df, hashing, lane_size)
        ) == [(f"a {n:04}", f"b {n:04}") for n in range(1_200)]


def test_prunes_comparisons_between_overlapping_histories_of_different_lengths(spark):
    lengths = {
        f"{length}-{copy}": length
        for length in (50, 100, 200, 400)
        for copy in range(3)
    }
    rows = [
        (name, START - n * HOUR, 1, 2, 1, 2, 1)
        for name, length in lengths.items()
        for n in range(length)
    ]
    candles_df = create_df(spark, STORED_CANDLES_SCHEMA, rows)
    tile_assignments_df = plan_tile_comparisons(
        group_by_time_bucket(
            normalize_returns(candles_df, find_comparable_products(candles_df))
        ),
        0.8,
        3,
    )
    assert collect_sorted_rows(
        tile_assignments_df.selectExpr("inline(comparisons)").distinct()
    ) == [(tile, tile) for tile in range(4)]


def test_conversion_follows_a_long_chain(spark):
    assets = ["USD", *(f"A{n}" for n in range(1, 35))]
    products = [
        (f"{base}-{quote}", base, quote) for quote, base in zip(assets, assets[1:])
    ]
    candles_df = create_df(
        spark,
        STORED_CANDLES_SCHEMA,
        [(pair, START, 2, 2, 2, 2, 1) for pair, _, _ in products],
    )
    rates_df = currency.conversion_rates(
        candles_df, create_df(spark, PRODUCTS_SCHEMA, products)
    )
    assert collect_sorted_rows(rates_df, "hops", "usd_rate") == [
        (hops, 2.0**hops) for hops in range(35)
    ]


def test_revision_history_is_unchanged_when_hot_keys_are_split_into_blocks(
    spark, odd_folder
):
    raw_df = MarketData(spark, odd_folder).raw_candles
    assert collect_sorted_rows(
        revision_history(raw_df, block_rows=4)
    ) == collect_sorted_rows(revision_history(raw_df))
