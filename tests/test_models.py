"""Model tests covering holdout accuracy, brute-force reference results and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import START, create_df, collect_sorted_rows
from wickwork.config import HOUR
from wickwork.models import forecasts
from wickwork.models.garch import fit_garch
from wickwork.models.regimes import (
    RegimeModel,
    fit_regimes,
    detect_regimes,
    build_spread_sequences,
)
from wickwork.models.segments import segment_products
from wickwork.schemas import STORED_CANDLES_SCHEMA
from wickwork.sources.market_data import MarketData

KEY_COLUMNS = ["product", "timestamp"]


@pytest.fixture(scope="module")
def candles(spark, sample_folder):
    return MarketData(spark, sample_folder).stored_candles


@pytest.fixture(scope="module")
def history(candles):
    pdf = candles.toPandas().sort_values(KEY_COLUMNS)
    by_product = pdf.groupby("product")
    return pdf.assign(
        earlier=by_product.cumcount(), later=by_product.cumcount(ascending=False)
    )


def perturb_candles(candles, condition):
    """Triple high, close and volume in rows matching the condition, to test for data leakage."""
    factor = F.when(condition, 3).otherwise(1)
    return candles.withColumns(
        {name: F.col(name) * factor for name in ("high", "close", "volume")}
    )


def collect_predictions(forecast, condition):
    df = forecast.predictions.where(condition)
    return [row[-1] for row in collect_sorted_rows(df, *KEY_COLUMNS, df.columns[-1])]


def test_spread_forecast_beats_persistence_baseline(candles, history):
    forecast = forecasts.forecast_spread(candles, START)
    spreads = (
        (history["high"] - history["low"]) / (history["high"] + history["low"]) * 200
    )
    expected = history.assign(previous=spreads.shift()).query(
        "timestamp >= @START and earlier >= 24"
    )
    pdf = forecast.predictions.toPandas().merge(
        expected, on=KEY_COLUMNS, how="outer", validate="1:1"
    )
    predictions = pdf["predicted"], pdf["previous"]
    errors = [
        np.abs(prediction - pdf["spread_pct"]).mean(skipna=False)
        for prediction in predictions
    ]
    assert list(forecast.scores.values()) == pytest.approx(errors)
    assert errors[0] <= 0.85 * errors[1] and pdf["predicted"].min() >= 0

    perturbed = forecasts.forecast_spread(
        perturb_candles(candles, F.col("timestamp") >= START), START
    )
    is_first_hour = F.col("timestamp") == START
    assert collect_predictions(perturbed, is_first_hour) == pytest.approx(
        collect_predictions(forecast, is_first_hour)
    )


def test_direction_forecast_auc_beats_chance(candles, history):
    forecast = forecasts.forecast_direction(candles, START)
    pdf = forecast.predictions.toPandas()
    positive_ranks = pdf["probability_up"].rank()[pdf["went_up"]]
    positive_count = pdf["went_up"].sum()
    auc = (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(pdf) - positive_count
    )
    assert len(pdf) == len(history.query("timestamp >= @START and earlier >= 24"))
    assert auc >= 0.55
    assert forecast.scores["area_under_roc"] == pytest.approx(auc, abs=1e-3)

    perturbed = forecasts.forecast_direction(
        perturb_candles(candles, F.col("timestamp") >= START), START
    )
    is_first_hour = F.col("timestamp") == START
    assert collect_predictions(perturbed, is_first_hour) == pytest.approx(
        collect_predictions(forecast, is_first_hour)
    )


def test_volume_forecast_beats_mean_baseline(spark, candles, history):
    forecast = forecasts.forecast_volume(candles)
    eligible = history.assign(y=np.log1p(history["volume"])).query(
        "earlier + later >= 95"
    )
    train_means = eligible.query("later >= 24").groupby("product")["y"].mean()
    pdf = forecast.predictions.toPandas().merge(
        eligible.query("later < 24"), on=KEY_COLUMNS, how="outer"
    )
    predictions = np.log1p(pdf["predicted_volume"]), pdf["product"].map(train_means)
    errors = [
        np.abs(prediction - pdf["y"]).mean(skipna=False) for prediction in predictions
    ]
    assert list(forecast.scores.values()) == pytest.approx(errors)
    assert errors[0] <= 0.9 * errors[1]

    perturbed = forecasts.forecast_volume(
        perturb_candles(spark.createDataFrame(history), F.col("later") < 24)
    )
    assert collect_predictions(perturbed, F.lit(True)) == pytest.approx(
        collect_predictions(forecast, F.lit(True))
    )


def test_segments_are_compact_and_non_empty(candles):
    pdf = segment_products(candles).toPandas().set_index("product")
    segments = pdf.pop("segment")
    scaled_features = (pdf - pdf.mean()) / pdf.std(ddof=0)
    centroids = scaled_features.groupby(segments).mean()
    distances = np.square(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segments).all()
    assert (
        distances.min(axis=1).sum() <= 0.5 * np.square(scaled_features.to_numpy()).sum()
    )


@pytest.mark.parametrize(
    "volumes", [[1], [1, 1, 1], [1, 1, 9], [1] * 60 + [2, 3, 4, 10**9]]
)
def test_segments_with_few_distinct_products(spark, volumes):
    rows = [
        (f"P{n}", step, 1, 2, 1, 2, volume)
        for n, volume in enumerate(volumes)
        for step in range(24)
    ]
    segments = segment_products(
        create_df(spark, STORED_CANDLES_SCHEMA, rows)
    ).toPandas()["segment"]
    assert len(segments) == len(volumes) and segments.nunique() == len(set(volumes))


def garch_likelihood(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, total = long_run_variance, 0.0
    for value in returns:
        total += np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return -0.5 * total, variance


def test_garch_finds_best_grid_point_across_chunks(spark):
    rng = np.random.default_rng(10)
    variance = 1.0
    garch_returns = []
    for shock in rng.standard_normal(5_000):
        garch_returns.append(shock * variance**0.5)
        variance = 0.01 + 0.03 * garch_returns[-1] ** 2 + 0.96 * variance
    histories = {
        "long": garch_returns,
        "one jump": [0] * 99 + [5],
        "short": garch_returns[:99],
        "still": [0] * 200,
    }
    rows = [
        (product, START + step * HOUR, 1, 2, 1, float(np.exp(log_return / 100)), 1)
        for product, product_returns in histories.items()
        for step, log_return in enumerate(product_returns)
    ]
    fits = fit_garch(
        create_df(spark, STORED_CANDLES_SCHEMA, rows), chunk_rows=1_000
    ).collect()

    assert sorted(fit.product for fit in fits) == ["long", "one jump"]
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    for fit in fits:
        returns = np.array(histories[fit.product])
        assert (fit.n_candles, fit.long_run_variance) == pytest.approx(
            (len(returns), np.mean(returns**2))
        )
        expected = garch_likelihood(returns, fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            expected, rel=1e-9
        )
        assert fit.log_likelihood == pytest.approx(
            garch_likelihood(returns, *grid)[0].max(), rel=1e-9
        )


def test_detects_known_regimes_in_synthetic_data(spark):
    rng = np.random.default_rng(11)
    is_turbulent = np.repeat(np.arange(20) % 2 == 1, [120, 40] * 10)
    spreads = (
        rng.gamma(6, 1 / 6, (2, len(is_turbulent)))
        * np.where(is_turbulent, 2.5, 1.0)
        * [[0.001], [0.02]]
    )
    rows = [
        (product, START + step * HOUR, 1, 1 + float(spread), 1, 1, 1)
        for product, product_spreads in zip("PQ", spreads)
        for step, spread in enumerate(product_spreads)
    ]
    actual = detect_regimes(
        create_df(spark, STORED_CANDLES_SCHEMA, [*rows, ("flat", START, 1, 1, 1, 1, 0)])
    ).toPandas()

    assert list(actual.query("product == 'flat'")["regime"]) == ["calm"]
    for product in "PQ":
        periods = actual[actual["product"] == product].sort_values("first_timestamp")
        assert (periods["regime"] != periods["regime"].shift()).all()
        assert (
            np.repeat(periods["regime"] == "turbulent", periods["n_candles"])
            == is_turbulent
        ).mean() > 0.97


def test_chunked_regimes_match_unchunked_result(spark):
    rng = np.random.default_rng(12)
    spreads = rng.gamma(3, 0.01, 300) * np.repeat([1, 2] * 5, 30)
    rows = [
        ("P", START + 5 * step * HOUR, 1, 1 + float(spread), 1, 1, 1)
        for step, spread in enumerate(spreads)
    ]
    candles = create_df(spark, STORED_CANDLES_SCHEMA, rows)

    chunks = build_spread_sequences(candles).toPandas().sort_values("first")
    columns = [
        np.concatenate(chunks[name].to_list()).tolist() for name in chunks.columns[2:]
    ]
    unchunked_df = spark.createDataFrame(
        [("P", START, *columns)], build_spread_sequences(candles).schema
    ).coalesce(1)
    model = fit_regimes(unchunked_df)
    (turbulence,) = next(model.decode([model.in_context(unchunked_df).toPandas()]))[
        "turbulence"
    ]
    assert model.converged and len(chunks) > 1

    for chunk_size in (1, 7):
        actual = (
            detect_regimes(candles, chunk_size)
            .toPandas()
            .sort_values("first_timestamp")
        )
        assert list(
            np.repeat(actual["regime"] == "turbulent", actual["n_candles"])
        ) == list(turbulence > 0.5)
        assert actual["confidence"] @ actual["n_candles"] == pytest.approx(
            np.maximum(turbulence, 1 - turbulence).sum()
        )


def test_regime_scan_spans_arrow_batches_without_grouped_map(spark, capsys):
    rng = np.random.default_rng(13)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    histories = {
        f"P{n:02}": rng.gamma(3, 0.4, 3 * (n % 9 + 1)).tolist() for n in range(40)
    }
    model = RegimeModel(np.array([0.9, 2.0]), np.array([[0.9, 0.1], [0.2, 0.8]]))

    def decode_turbulence(chunk_size):
        rows = [
            (name, n, spreads[n : n + chunk_size])
            for name, spreads in histories.items()
            for n in range(0, len(spreads), chunk_size)
        ]
        chunks_df = model.in_context(
            session.createDataFrame(
                rows, "product string, first bigint, relative array<double>"
            )
        )
        chunks_df.explain()
        sorted_pdf = (
            chunks_df.toPandas()
            .sort_values(["product", "first"])
            .assign(timestamp=None, spread_pct=None)
        )
        return np.concatenate(next(model.decode([sorted_pdf]))["turbulence"].to_list())

    assert decode_turbulence(3) == pytest.approx(decode_turbulence(100))
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out
