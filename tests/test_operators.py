"""Test block-wise operators against reference implementations, using small blocks to exercise block boundaries."""

import math
import statistics
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, collect_sorted_rows
from wickwork.config import DAY
from wickwork.operators import ranges, series
from wickwork.operators.frames import salted_join
from wickwork.operators.graph import connected_components
from wickwork.operators.quantiles import exact_quantiles
from wickwork.operators.smoothing import decayed_sums

POINT_SCHEMA = "product string, timestamp bigint, value double"


@pytest.fixture(scope="module")
def histories():
    """Return dense, sparse and single-row series as ordered lists of (timestamp, value) pairs."""
    rng = Random(3)
    times_by_product = {
        "dense": range(-50, 250),
        "sparse": sorted(rng.sample(range(5_000), 60)),
        "single": [7],
    }
    values = [1.0, 1.0, 1.0, -2.0, 5.0]
    return {
        name: [(time, rng.choice(values)) for time in times]
        for name, times in times_by_product.items()
    }


@pytest.fixture(scope="module")
def points(spark, histories):
    return create_df(
        spark,
        POINT_SCHEMA,
        [(name, *point) for name, history in histories.items() for point in history],
    )


@pytest.fixture(params=[None, 1, 10])
def ordering(request):
    return series.SeriesSpec(("product",), ("timestamp",), request.param)


def collect_by_product(df, *columns):
    rows = collect_sorted_rows(df, "product", "timestamp", *columns)
    return {
        name: [row[2:] for row in group]
        for name, group in groupby(rows, lambda row: row[0])
    }


def get_values(history):
    return [value for _, value in history]


def test_running_aggregates(points, histories, ordering):
    summed_df = series.running_sum(points, ordering, total=F.col("value"))
    actual = collect_by_product(
        series.running_max(summed_df, ordering, peak=F.col("total")), "total", "peak"
    )
    for name, history in histories.items():
        totals = list(accumulate(get_values(history)))
        assert actual[name] == list(zip(totals, accumulate(totals, max)))


def test_split_evenly_distributes_rows_with_same_timestamp(spark):
    spec = series.SeriesSpec((), ("instant", "id"), 10)
    blocks_df = spec.split_evenly(
        spark.range(600_000).withColumns({"instant": F.lit(0), "padding": F.rand(1)})
    )
    numbered_df = series.running_sum(blocks_df, spec, number=F.lit(1))
    assert numbered_df.filter(F.col("number") == F.col("id") + 1).count() == 600_000
    assert blocks_df.select(series.BLOCK_COLUMN).distinct().count() > 1


def test_lookback_spans_multiple_blocks(points, histories, ordering):
    def build_lookback_columns(window):
        return {"recent": F.collect_list("value").over(window.rowsBetween(-25, -1))}

    actual = collect_by_product(
        series.with_lookback(points, ordering, 25, build_lookback_columns), "recent"
    )
    for name, history in histories.items():
        assert actual[name] == [
            (get_values(history)[max(0, i - 25) : i],) for i in range(len(history))
        ]


def test_lag_and_lead(points, histories, ordering):
    lag_lead_df = series.with_next(
        series.with_previous(points, ordering, a="timestamp"), ordering, b="timestamp"
    )
    actual = collect_by_product(lag_lead_df, "a", "b")
    for name, history in histories.items():
        padded = [None, *(timestamp for timestamp, _ in history), None]
        assert actual[name] == list(zip(padded, padded[2:]))


def test_collapse_runs_merges_across_blocks(points, histories, ordering):
    aggregations = {"timestamp": F.min, "value": F.max, "n": F.sum}
    runs_df = series.collapse_runs(
        points.withColumn("n", F.lit(1)),
        ordering,
        series.unchanged("value"),
        aggregations,
    )
    actual = collect_by_product(runs_df, "value", "n", "opens_series")
    for name, history in histories.items():
        expected = enumerate(groupby(get_values(history)))
        assert actual[name] == [
            (value, len(list(run)), i == 0) for i, (value, run) in expected
        ]


@pytest.mark.parametrize("span", [None, 7, 500])
def test_decayed_sums_do_not_truncate_history(spark, span):
    values = [3.0, 1e9, 2.0] + [0.0] * 1_500
    df = create_df(
        spark, POINT_SCHEMA, [("p", step, value) for step, value in enumerate(values)]
    )
    spec = series.SeriesSpec(("product",), ("timestamp",), span)
    smoothed_df = decayed_sums(
        df, spec, quick=(0.7, F.col("value")), slow=(0.99, F.col("value"))
    )
    for decay, actual in zip(
        (0.7, 0.99), zip(*collect_by_product(smoothed_df, "quick", "slow")["p"])
    ):
        expected = list(accumulate(values, lambda total, value: decay * total + value))
        assert list(actual) == pytest.approx(expected, rel=1e-11, abs=0)


def test_quantiles_are_exact_beyond_sketch_accuracy(spark):
    rng = Random(4)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(150_000)],
        "tied": [rng.choice([0.0, 0.0, 1.0]) for _ in range(5_001)],
        "halves": [0.0, 1.0] * 3_000,
        **{f"size {n}": [rng.random() for _ in range(n)] for n in (1, 2, 3, 20, 21)},
    }
    rows = [
        (name, step, value)
        for name, values in groups.items()
        for step, value in enumerate(values)
    ]
    df = create_df(
        spark, POINT_SCHEMA, [*rows, ("large", -1, None), ("only nulls", 0, None)]
    ).repartition(5)
    args = (df, ["product"], "value", "timestamp")
    assert collect_sorted_rows(exact_quantiles(*args, midpoint=True, median=0.5)) == [
        (name, len(values), statistics.median(values))
        for name, values in sorted(groups.items())
    ]
    assert collect_sorted_rows(
        exact_quantiles(*args, low=0.5, high=0.95), "product", "low", "high"
    ) == [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in (50, 95)
            ),
        )
        for name, values in sorted(groups.items())
    ]


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(
    spark, points, monkeypatch, how, small
):
    monkeypatch.setattr(
        "wickwork.operators.frames.fits_broadcast", lambda lookup_df: small
    )
    lookup_df = create_df(
        spark, "product string, tag int", [("dense", 1), ("dense", 2), ("absent", 3)]
    )
    joined_df = salted_join(points, lookup_df, ["product"], "timestamp", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        points.join(lookup_df, "product", how)
    )


def test_uncovered_ranges_match_brute_force(spark):
    rng = Random(5)
    starts = [rng.randint(-200, 200) for _ in range(120)]
    intervals = [
        ("p", start, start + rng.randint(-2, 9), rng.random() < 0.4) for start in starts
    ]

    def expand_to_seconds(covers):
        return {
            second
            for _, start, end, flag in intervals
            if flag == covers
            for second in range(start, end + 1)
        }

    uncovered = expand_to_seconds(False) - expand_to_seconds(True)
    gap_starts, gap_ends = (
        sorted(s for s in uncovered if s + step not in uncovered) for step in (-1, 1)
    )
    df = create_df(
        spark, "product string, start bigint, end bigint, covers boolean", intervals
    )
    gaps_df = ranges.uncovered_ranges(df, ["product"], F.col("covers"))
    assert collect_sorted_rows(gaps_df, "start", "end") == list(
        zip(gap_starts, gap_ends)
    )


def test_asof_join_matches_latest_quote_within_tolerance(spark):
    quotes_df = create_df(
        spark, POINT_SCHEMA, [("p", 10, 1.0), ("p", 20, 2.0), ("q", 0, 9.0)]
    )
    times = [9, 10, 19, 20, 20 + DAY, 21 + DAY]
    df = create_df(
        spark, "product string, timestamp bigint", [("p", time) for time in times]
    )
    joined_df = ranges.asof_join(df, quotes_df, ["product"], DAY, "timestamp")
    assert collect_sorted_rows(joined_df, "timestamp", "value") == list(
        zip(times, [None, 1.0, 1.0, 2.0, 2.0, None])
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(6).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 50)),
        (1, 50),
        (77, 77),
    ]
    roots_df = connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(roots_df) == [(node, 1) for node in range(2, 51)] + [
        (node, 100) for node in range(101, 400)
    ]
