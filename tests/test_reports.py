"""Tests for report exports, sort order and report queries."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    START,
    arrow_table,
    utc_datetime,
    feed,
    create_df,
    collect_sorted_rows,
)
from tests.odd_market import EDGE_CASE_IDS, DST_GAP_TIMESTAMP
from wickwork.config import DAY
from wickwork.operators import cleaning
from wickwork.reports import lookups
from wickwork.reports.export import (
    FILE_FORMATS,
    REPORTS,
    Export,
    export_reports,
    join_reports,
    write_exports,
)
from wickwork.reports.queries import compare_products
from wickwork.schemas import STORED_CANDLES_SCHEMA
from wickwork.sources.market_data import MarketData
from wickwork.sources.queries import clean_feed


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trips_ids_timestamps_and_values(spark, tmp_path, file_format):
    ids = [*EDGE_CASE_IDS, " ", "\t", "a\rb", '""', "\\", "null", "\ufeffx"]
    candle = [DST_GAP_TIMESTAMP + 1e-6, 1e-7, 3, 1, 2, 1 / 3]
    candles = cleaning.clean(feed(spark, dict.fromkeys(ids, [candle])))
    for name, exported_df in export_reports(
        candles, str(tmp_path), file_format=file_format
    ).items():
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(
            REPORTS[name].of(candles)
        )


def test_export_writes_sorted_files_and_overwrites_previous_output(
    spark, odd_folder, tmp_path
):
    candles = MarketData(spark, odd_folder).candles
    export_reports(candles.limit(5), str(tmp_path), "required")
    for name in export_reports(candles, str(tmp_path)):
        files = sorted((tmp_path / name).glob("*.parquet"))
        rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        assert [
            (row["product"], row["datetime"]) for row in rows
        ] == collect_sorted_rows(candles, "product", "datetime")


@pytest.mark.parametrize("names", [["price_change_trends"], list(REPORTS)])
def test_export_is_sorted_across_files_with_skewed_products(spark, tmp_path, names):
    raw_df = spark.range(200_000).selectExpr(
        "id AS seq",
        "if(id % 2 = 0, 'M', chr(65 + id % 26)) AS product",
        "array(id * 600 + 1, 1, 3, 1 + rand(1), 1 + rand(2), 0) AS candle",
    )
    write_exports(
        cleaning.clean(raw_df), [Export(name, str(tmp_path)) for name in names]
    )
    for name in names:
        files = sorted((tmp_path / name).glob("*.parquet"))
        table = pa.concat_tables(map(pq.read_table, files))
        assert len(files) > 1 and table.num_rows == 200_000
        assert table.equals(
            table.sort_by([("product", "ascending"), ("datetime", "ascending")])
        )


def test_shared_input_is_sorted_once_and_cached_before_writes(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Export,
        "write",
        lambda _, df: df._jdf.queryExecution().optimizedPlan().toString(),
    )
    for plan in export_reports(
        MarketData(spark, odd_folder).candles, str(tmp_path)
    ).values():
        cached_plan = plan.partition("InMemoryRelation")[2].partition("Initial Plan")[0]
        assert "isFinalPlan=true" in cached_plan
        assert len(re.findall(r"Sort \[.*timestamp", cached_plan)) == 1
        assert "spread" not in cached_plan


def test_reports_keep_duplicates_and_nulls_but_trends_require_product(spark, tmp_path):
    complete_row = ("P", START, 1, 3, 1, 2, 5)
    null_price_row = ("P", START + 40 * DAY, None, None, None, None, 6)
    candles = cleaning.enrich(
        create_df(
            spark,
            STORED_CANDLES_SCHEMA,
            [complete_row, complete_row, null_price_row, (None, *complete_row[1:])],
        )
    )
    required = export_reports(candles, str(tmp_path), "required")
    assert collect_sorted_rows(required["hourly_volume"], "product", "volume") == [
        ("", 5),
        ("P", 5),
        ("P", 5),
        ("P", 6),
    ]
    additional = export_reports(candles, str(tmp_path), "additional")
    assert collect_sorted_rows(additional["price_volatility"], "spread_pct") == [
        (None,),
        (100,),
        (100,),
    ]
    assert collect_sorted_rows(
        additional["price_change_trends"], "cumulative_change"
    ) == [(100,), (200,), (200,)]

    export_reports(candles.filter("product is null"), str(tmp_path), "additional")
    assert pq.read_table(tmp_path / "price_change_trends").num_rows == 0


def round_trip_report(spark, report_dir, name, rows, num_files):
    """Write (product, epoch seconds, value) rows to `num_files` Parquet files and read them back."""
    report_dir.mkdir()
    table = arrow_table(
        f"product string, datetime timestamp_ntz, {name} double",
        [(p, utc_datetime(s), v) for p, s, v in rows],
    )
    for index, batch in enumerate(table.to_batches(len(rows) // num_files)):
        pq.write_table(
            pa.table(batch), report_dir / f"part-{99_999 + index}-a-b-c000.parquet"
        )
    return spark.read.parquet(str(report_dir))


def test_join_reports_aggregates_after_single_shuffle_with_one_partition_per_file(
    spark, tmp_path, capsys
):
    rows = [("P", START + second, 1.0) for second in range(3)]
    join_reports(
        [round_trip_report(spark, tmp_path / name, name, rows, 3) for name in "ab"],
        ["a", "b"],
    ).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert re.match(
        r" hashpartitioning\(product#\d+, datetime#\d+, 6\)", before_shuffle
    )
    assert "Aggregate" not in before_shuffle


def test_join_reports_preserves_nulls_and_duplicate_timestamps(spark, tmp_path):
    candles = [
        (None, START, 1.0, 2.0),
        ("P", START, 3.0, 9.0),
        ("P", START, 4.0, 8.0),
        ("Q", START, 5.0, None),
    ]
    left_df = round_trip_report(
        spark, tmp_path / "a", "a", [(p, s, a) for p, s, a, _ in candles], 2
    )
    right_df = round_trip_report(
        spark, tmp_path / "b", "b", [(p, s, b) for p, s, _, b in candles], 1
    )
    assert collect_sorted_rows(join_reports([left_df, right_df], ["a", "b"])) == [
        (p, utc_datetime(s), a, b) for p, s, a, b in candles
    ]


def test_empty_or_missing_table_returns_empty_reports_and_writes_no_files(
    spark, empty_folder, tmp_path
):
    for input_dir in (empty_folder, str(tmp_path)):
        reports = export_reports(MarketData(spark, input_dir).candles, str(tmp_path))
        assert [df.count() for df in reports.values()] == [0] * 4
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("choice", [{"report_set": "some"}, {"file_format": "html"}])
def test_rejects_unknown_report_set_or_file_format(spark, odd_folder, tmp_path, choice):
    with pytest.raises(ValueError, match="unknown"):
        export_reports(MarketData(spark, odd_folder).candles, str(tmp_path), **choice)


def test_cumulative_change_is_exact_and_does_not_overflow_on_extreme_values(spark):
    open_close_prices = {
        "plain": [(100, 100.1), (100, 100.2), (100, 99.7)],
        "absurd": [(1e-30, 1e30), (1, 2)],
    }
    raw_candles = {
        product: [
            [START + step * 40 * DAY, 1, 2, *prices, 0]
            for step, prices in enumerate(price_pairs)
        ]
        for product, price_pairs in open_close_prices.items()
    }
    trends = collect_sorted_rows(
        REPORTS["price_change_trends"].of(cleaning.clean(feed(spark, raw_candles)))
    )
    assert [row[-1] for row in trends] == [
        pytest.approx(1e62),
        pytest.approx(1e62),
        0.1,
        0.3,
        0.0,
    ]


def test_ordered_queries_return_sorted_rows(spark, odd_folder):
    for query, sort_columns in {
        compare_products: ["datetime"],
        clean_feed: ["product", "timestamp", "seq"],
    }.items():
        keys = [
            [row[name] for name in sort_columns]
            for row in query(spark, odd_folder).collect()
        ]
        assert keys == sorted(keys)


def test_sql_accepts_named_parameters(spark, odd_folder):
    sql = "SELECT avg_price FROM candles WHERE product = :id"
    result_df = lookups.query_candles(
        MarketData(spark, odd_folder).candles, sql, {"id": "EPOCH-USD"}
    )
    assert collect_sorted_rows(result_df) == [(2.67,)]
