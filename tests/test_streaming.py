"""Tests for streaming jobs with out-of-order data and failures. Basic replay tests are in ``test_queries``."""

from random import Random
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.builders import (
    START,
    utc_datetime,
    feed,
    create_df,
    collect_sorted_rows,
    rows_written,
)
from wickwork.config import DAY, HOUR
from wickwork.plans.loads import load_raw
from wickwork.schemas import TRADES_SCHEMA
from wickwork.sources.candle_table import CandleTable
from wickwork.streaming.alerts import PriceMoveAlerts, PriceMoveRule
from wickwork.streaming.candles import CandleLoad, Ticker, TrendReport
from wickwork.streaming.job import Recording, read_landing_stream, replay
from wickwork.streaming.responses import ResponseIngest
from wickwork.streaming.trades import LiveCandles, TradeRangeCheck, TradingSessions

IN_ORDER = ["received_at", "trade_id"]
SHUFFLED = ["chance"]


def trades(spark, *time_offsets, first_id=0, product="P", price=1.0):
    """Build trades for one product from (traded, received) offsets in seconds from ``START``."""
    rows = [
        (n, product, utc_datetime(START + a), utc_datetime(START + b), price, 1.0)
        for n, (a, b) in enumerate(time_offsets, first_id)
    ]
    return create_df(spark, TRADES_SCHEMA, rows)


def test_late_trade_merges_sessions_across_midnight(spark, tmp_path):
    job = TradingSessions(spark, str(tmp_path))
    job.process(trades(spark, (-300, 0), (300, 300)), 0)
    assert job.result().count() == 2
    job.process(trades(spark, (300, 300), (0, DAY), first_id=1), 1)
    sessions = collect_sorted_rows(
        job.result(), "first_trade", "last_trade", "n_trades"
    )
    assert sessions == [(utc_datetime(START - 300), utc_datetime(START + 300), 3)]


def test_trend_is_correct_after_each_batch(spark, tmp_path):
    job = TrendReport(spark, str(tmp_path))
    batches = [
        (0, 110, [10]),
        (60, 105, [10, 15]),
        (-60, 101, [1, 11, 16]),
        (0, 90, [1, -9, -4]),
    ]
    for batch_id, (day, close, expected) in enumerate(batches):
        job.process(
            feed(spark, {"P": [[START + day * DAY, 1, 2, 100, close, 0]]}, batch_id),
            batch_id,
        )
        assert [
            total
            for _, total in collect_sorted_rows(
                job.result(), "timestamp", "cumulative_change"
            )
        ] == expected


def test_late_trades_are_routed_to_side_output(spark, tmp_path):
    trades_df = trades(spark, (0, 2 * HOUR), (1, 2 * HOUR + 1))
    recording = Recording(trades_df.union(trades_df), IN_ORDER, str(tmp_path / "input"))
    assert collect_sorted_rows(
        replay(LiveCandles(spark, str(tmp_path)), recording), "n_trades"
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "late")), "trade_id"
    ) == [(1,)]


def test_trade_arriving_days_out_of_order_is_counted_once(spark, tmp_path):
    job = LiveCandles(spark, str(tmp_path))
    job.process(trades(spark, (0, 0), (3 * DAY, 3 * DAY)), 0)
    job.process(trades(spark, (1, 1), (0, 0), first_id=-1), 1)
    assert collect_sorted_rows(job.result(), "timestamp", "n_trades") == [
        (START, 2),
        (START + 3 * DAY, 1),
    ]


def test_alerts_quarantine_out_of_order_trades_but_not_duplicates(spark, tmp_path):
    job = PriceMoveAlerts(spark, str(tmp_path))
    first_batch = trades(spark, (5, 5))
    job.process(first_batch, 0)
    job.process(
        first_batch.union(trades(spark, (4, 4), (6, 6), first_id=1, price=1.02)), 1
    )
    assert collect_sorted_rows(
        job.result(), "trade_id", "direction", "reference_price"
    ) == [(2, "up", 1.0)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out_of_order")), "trade_id"
    ) == [(1,)]


def test_batch_load_preserves_stream_ordering(spark, tmp_path):
    job = CandleLoad(spark, str(tmp_path))
    job.process(
        feed(spark, {"P": [[START, 1, 2, 1, 2, 0], [START], None, None]}, 100), 0
    )
    table = CandleTable(spark, str(tmp_path / "candles"))
    load_raw(table, feed(spark, {"Q": [[START, 1, 2, 1, 1, 0]]}))
    table.compact()
    job.process(feed(spark, {"P": [[START, 1, 2, 1, 1.5, 0]]}, 5), 1)
    assert collect_sorted_rows(job.result(), "product", "close") == [("P", 2), ("Q", 1)]
    skipped = spark.read.parquet(str(tmp_path / "skipped"))
    assert collect_sorted_rows(skipped, "product", "reason", "count") == [
        ("P", "bad_arity", 1),
        ("P", "malformed", 2),
    ]


@pytest.mark.parametrize(
    ("job_type", "table", "day", "rows"),
    [
        (CandleLoad, "candles", 0, 1),
        (Ticker, "ticker", 99, 1),
        (Ticker, "ticker", 0, 0),
        (TrendReport, "trend", 90, 10),
    ],
)
def test_candle_correction_rewrites_only_affected_rows(
    spark, tmp_path, job_type, table, day, rows
):
    job = job_type(spark, str(tmp_path))
    history = [[START + n * DAY, 1, 2, 1, 2, 0] for n in range(100)]
    job.process(feed(spark, {"P": history, "Q": history}), 0)
    with rows_written(tmp_path / table) as written:
        job.process(
            feed(spark, {"P": [[START + day * DAY, 1, 2, 1, 1.5, 0]]}, 1_000), 1
        )
    assert [row["product"] for row in written] == ["P"] * rows


def test_late_trade_rewrites_only_affected_session(spark, tmp_path):
    job = TradingSessions(spark, str(tmp_path))
    hourly = [(n * HOUR, n * HOUR) for n in range(5)]
    job.process(
        trades(spark, *hourly).union(trades(spark, *hourly, first_id=10, product="Q")),
        0,
    )
    with rows_written(tmp_path / "sessions") as written:
        job.process(trades(spark, (HOUR, DAY), first_id=20), 1)
    assert [(row["product"], row["n_trades"]) for row in written] == [("P", 2)]


def test_earlier_band_retracts_only_affected_flags(spark, tmp_path):
    job = TradeRangeCheck(spark, str(tmp_path))
    narrow_candles = [[START, 2, 3, 2, 2, 0]]
    trades_df = trades(spark, (0, 0)).union(
        trades(spark, (0, 0), first_id=1, product="Q")
    )
    job.process(
        job.prepare(
            trades_df, feed(spark, {"P": narrow_candles, "Q": narrow_candles}, 10)
        ),
        0,
    )
    with rows_written(tmp_path / "bands") as bands, rows_written(
        tmp_path / "flags"
    ) as flags:
        job.process(
            job.prepare(trades(spark), feed(spark, {"P": [[START, 1, 3, 2, 2, 0]]})), 1
        )
    assert [row["product"] for row in bands + flags] == ["P", "P"]
    assert collect_sorted_rows(job.result(), "trade_id", "seq", "low") == [(1, 11, 2)]


def test_range_check_reads_each_row_once_and_leaves_nothing_cached(spark, tmp_path):
    job = TradeRangeCheck(spark, str(tmp_path / "job"))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    for day in range(3):
        inputs = {
            str(tmp_path / "trades"): trades(
                spark, (day * DAY, day * DAY), first_id=day
            ),
            str(tmp_path / "feed"): feed(
                spark, {"P": [[START + day * DAY, 2, 3, 2, 2, 0]]}, day
            ),
        }
        for path, df in inputs.items():
            df.write.parquet(path, "append")
        query = job.start(
            *(
                read_landing_stream(spark, path, df.schema)
                for path, df in inputs.items()
            )
        )
        query.awaitTermination()
        assert [source.numInputRows for source in query.lastProgress.sources] == [1, 1]
    assert collect_sorted_rows(job.result(), "trade_id", "seq") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert set(get_cached_rdds()) <= cached_before


def test_range_check_ignores_duplicates_invalid_rows_and_empty_batches(spark, tmp_path):
    job = TradeRangeCheck(spark, str(tmp_path))
    narrow_candle = [START, 2, 3, 2, 2, 0]
    on_time = trades(spark, (0, 0), (DAY, DAY))
    late = trades(spark, (1, 2 * DAY), first_id=2)
    invalid = create_df(
        spark,
        TRADES_SCHEMA,
        [
            (8, "P", None, utc_datetime(START), 1.0, 1.0),
            (9, "P", utc_datetime(START), utc_datetime(START), None, 1.0),
        ],
    )
    batches = [
        (on_time.union(on_time).union(invalid), [None, [START]], []),
        (trades(spark), [narrow_candle, narrow_candle], [(0, 10)]),
        (trades(spark), [], [(0, 10)]),
        (on_time.union(late), [[START, 1, 3, 2, 2, 0]], [(0, 10), (2, 10)]),
    ]
    for batch_id, (trades_df, candles, expected_flags) in enumerate(batches):
        job.process(
            job.prepare(trades_df, feed(spark, {"P": candles}, 10 * batch_id)), batch_id
        )
        assert collect_sorted_rows(job.result(), "trade_id", "seq") == expected_flags


def test_stream_on_cluster_requires_partition_count():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="number of partitions"):
        ResponseIngest(cluster_session, "folder").start()


@pytest.mark.parametrize("step", [0.001, 0.01])
def test_prefiltering_random_walk_batches_preserves_all_alerts(step):
    rng, rule = Random(8), PriceMoveRule(0.02)
    prices = pd.Series([1 + rng.gauss(0, step) for _ in range(20_000)]).cumprod()
    random_walk = pd.DataFrame({"product": "P", "price": prices})
    batches = [
        random_walk.iloc[start : start + 700]
        for start in range(0, len(random_walk), 700)
    ]
    candidates = pd.concat(
        filtered for batch in batches for filtered in rule.candidates([batch])
    )
    pd.testing.assert_frame_equal(
        next(rule.moves([candidates])), next(rule.moves([random_walk]))
    )
    assert len(candidates) < len(random_walk) / 3

    expected = [prices[0]]
    for price in prices:
        expected += [price] * (not expected[-1] * 0.98 < price < expected[-1] * 1.02)
    assert [
        price for moves in rule.moves(batches) for price in moves["price"]
    ] == expected
