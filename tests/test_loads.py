"""Tests for load modes, row counts, idempotency and failure recovery."""

import pytest

from tests.builders import (
    END,
    START,
    list_data_files,
    feed,
    create_df,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_reference_query
from wickwork.config import DAY, DEFAULTS, HOUR
from wickwork.plans import loads, queries
from wickwork.plans.run import run
from wickwork.schemas import LOAD_REQUESTS_SCHEMA
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.feeds import FeedSource
from wickwork.sources.tables import Layout

FIRST_FETCH = {
    "AAA-USD": [
        [START + 2 * HOUR, 98, 111, 110, 99, 0],
        [START + HOUR, 99, 112, 100, 110, 12.5],
        [START, 95, 105, 100, 100, 10],
    ],
    "BBB-USD": [
        [START + 3 * HOUR, 2.5, 3.5, 3, 2.75, 7],
        [START, 2.67, 2.68, 2.67, 2.68, 4],
    ],
}
LATER_FETCH = {
    "AAA-USD": [
        [START + 2 * HOUR, 98, 111, 110, 105, 3],
        [START + 3 * HOUR, 100, 108, 105, 106, 1],
        [START + 3 * HOUR, 100, 108, 105, 107, 2],
        [START + 3 * HOUR, 100, 108, 105, 108, -1],
    ],
    "BBB-USD": [[START + HOUR, 1, 2, 1, 2, 1]],
    "CCC-USD": [
        [START - HOUR, 1, 2, 1, 1.5, 1],
        [START, 1, 2, 1, 2, 1],
        [END + 1, 1, 2, 1, 2, 1],
    ],
}


@pytest.fixture
def table(spark, tmp_path):
    table = CandleTable(spark, str(tmp_path / "candles"))
    loads.load_raw(table, feed(spark, FIRST_FETCH))
    return table


@pytest.fixture
def later(spark):
    return FeedSource(feed(spark, LATER_FETCH))


def get_close_prices(table, product):
    return [
        close
        for _, close in collect_sorted_rows(
            table.select([product]), "timestamp", "close"
        )
    ]


def counts(result):
    return result.fetched, result.transformed, result.loaded


def test_load_computes_derived_metrics(table):
    assert collect_sorted_rows(
        table.read(),
        "product",
        "timestamp",
        "avg_price",
        "price_change",
        "price_change_pct",
    ) == [
        ("AAA-USD", START, 100.0, 0.0, 0.0),
        ("AAA-USD", START + HOUR, 105.25, 10.0, 10.0),
        ("AAA-USD", START + 2 * HOUR, 104.5, -11.0, -10.0),
        ("BBB-USD", START, 2.67, 0.01, 0.3745),
        ("BBB-USD", START + 3 * HOUR, 2.94, -0.25, -8.3333),
    ]
    assert collect_sorted_rows(
        table.select(start=START + 1, end=START + 2 * HOUR), "close"
    ) == [(99,), (110,)]
    assert table.select(start=START + 60 * DAY).inputFiles() == []


def test_incremental_load_resumes_per_product_and_is_append_only(
    table, later, tmp_path
):
    products = ["AAA-USD", "BBB-USD", "CCC-USD", "AAA-USD"]
    files_before = list_data_files(tmp_path / "candles")
    result = loads.load(table, later, products, defaults=DEFAULTS)
    assert counts(result) == (4, 3, 3)
    assert collect_sorted_rows(
        result.products, "product", "fetched", "skipped", "stored"
    ) == [
        ("AAA-USD", 3, 1, 4),
        ("BBB-USD", 0, 0, 2),
        ("CCC-USD", 1, 0, 1),
    ]
    assert get_close_prices(table, "AAA-USD") == [100, 110, 99, 107]

    files_after = list_data_files(tmp_path / "candles")
    assert files_before < files_after
    assert counts(loads.load(table, later, products, defaults=DEFAULTS)) == (0, 0, 0)
    assert list_data_files(tmp_path / "candles") == files_after


def test_full_refresh_upserts_without_deleting(table, later):
    assert counts(loads.load(table, later, full_refresh=True, defaults=DEFAULTS)) == (
        5,
        4,
        4,
    )
    assert get_close_prices(table, "AAA-USD") == [100, 110, 105, 107]
    assert get_close_prices(table, "BBB-USD") == [2.68, 2, 2.75]
    assert get_close_prices(table, "CCC-USD") == []


def test_loads_entire_feed_by_default(table, later):
    loads.load(table, later)
    assert get_close_prices(table, "CCC-USD") == [1.5, 2, 2]


def test_table_rejects_mismatched_granularity(spark, table, later):
    with pytest.raises(ValueError, match="holds 3600 s candles, not 300 s"):
        loads.load(table, FeedSource(later.raw, 300), full_refresh=True)
    with pytest.raises(ValueError, match="holds 3600 s candles, not 300 s"):
        CandleTable(spark, table.folder.path, granularity=300)
    assert get_close_prices(table, "AAA-USD") == [100, 110, 99]


def test_explicit_start_overrides_high_watermark(table, later):
    loads.load(
        table,
        later,
        ["AAA-USD", "CCC-USD"],
        start="2025-11-16",
        end="2025-11-17T03:00:00+01:00",
    )
    assert get_close_prices(table, "AAA-USD") == [100, 110, 105]
    assert get_close_prices(table, "CCC-USD") == [1.5, 2]


def test_inverted_range_loads_nothing_and_unparseable_start_raises(table, later):
    assert counts(loads.load(table, later, start=END, end=START)) == (0, 0, 0)
    with pytest.raises(ValueError, match="yesterday"):
        loads.load(table, later, start="yesterday")


def test_backfill_loads_only_requested_ranges_and_records_invalid_requests(
    spark, table, later, tmp_path
):
    requests = [
        (1, ["CCC-USD"], "2025-11-16", "2025-11-16T23:00:00", False),
        (2, ["CCC-USD"], "2025-11-25", "2025-11-25", False),
        (3, ["AAA-USD"], None, None, True),
        (4, ["BBB-USD"], "2025-11-17", "soon", False),
    ]
    result = loads.backfill(
        table,
        later.raw,
        create_df(spark, LOAD_REQUESTS_SCHEMA, requests),
        str(tmp_path),
    )
    assert counts(result) == (2, 2, 2)
    assert collect_sorted_rows(table.select(["CCC-USD"]), "timestamp") == [
        (START - HOUR,),
        (END + 1,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unreadable_requests")), "request_id"
    ) == [(4,)]


def test_failed_strict_load_leaves_table_unchanged_and_writes_no_reports(
    spark, table, tmp_path
):
    source = FeedSource(feed(spark, {"AAA-USD": [[END, 1, 2, 1, 2, 1], None]}))
    with pytest.raises(Exception, match="malformed candle for AAA-USD"):
        run(table, source, str(tmp_path / "reports"), strict=True)
    table.recover()
    assert table.read().count() == 5
    assert not (tmp_path / "reports").exists()


def test_run_can_skip_load_or_reports(table, later, tmp_path):
    reports_dir = tmp_path / "reports"
    assert (
        run(
            table, later, str(reports_dir), skip_reports=True, defaults=DEFAULTS
        ).reports
        == {}
    )
    assert not reports_dir.exists()
    result = run(table, None, str(reports_dir), skip_load=True, report_set="required")
    assert result.load is None
    assert {path.name for path in reports_dir.iterdir()} == {
        "hourly_volume",
        "avg_price",
    }
    assert result.reports["avg_price"].count() == 6


@pytest.mark.parametrize(
    "query",
    [
        queries.first_load,
        queries.full_refresh_load,
        queries.backfill_load,
        queries.fetch_and_archive,
        queries.response_load,
        queries.archive_replay,
        queries.refresh_daily_rollup,
    ],
)
def test_rerun_is_idempotent_and_writes_no_data_files(
    spark, odd_folder, tmp_path, query
):
    first_result = query(spark, odd_folder, str(tmp_path)).toArrow()
    files = set(tmp_path.glob("**/data/*/*/*/*.parquet"))
    assert_same_rows(query(spark, odd_folder, str(tmp_path)).toArrow(), first_result)
    assert set(tmp_path.glob("**/data/*/*/*/*.parquet")) == files


@pytest.mark.parametrize("query", [queries.full_refresh_load])
def test_large_table_partition_layout_matches_reference(
    spark, odd_folder, monkeypatch, query
):
    monkeypatch.setattr(Layout, "for_size", lambda size: Layout("day", shards=2))
    assert_same_rows(
        query(spark, odd_folder).toArrow(), run_reference_query(query, odd_folder)
    )


def test_gap_repair_is_idempotent(spark, odd_folder, tmp_path):
    first, second = (
        queries.gap_repair_load(spark, odd_folder, str(tmp_path)).toPandas()
        for _ in range(2)
    )
    assert first["repaired"].sum() > 0 == second["repaired"].sum()
    assert first["n_candles"].sum() == second["n_candles"].sum()


def test_recovery_scenario_interrupts_write_and_cleans_up(spark, odd_folder, tmp_path):
    queries.resume_stopped_load(spark, odd_folder, str(tmp_path))
    assert len(list((tmp_path / "candles" / "_runs").iterdir())) == 1
    assert not list((tmp_path / "candles" / "_pending").iterdir())
    assert CandleTable(spark, str(tmp_path / "candles")).unused_folders() == []
