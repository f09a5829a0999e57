"""The feed and exchange sources, and the two archive formats."""

import io
import json
import os
import urllib.error
import urllib.request
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.builders import (
    END,
    START,
    utc_datetime,
    create_df,
    collect_sorted_rows,
    write_market_data,
)
from wickwork.config import DEFAULTS, HOUR
from wickwork.plans import loads, replays
from wickwork.plans.queries import response_load
from wickwork.plans.run import run
from wickwork.quality.queries import quarantine_rejects
from wickwork.schemas import API_RESPONSES_SCHEMA, RAW_ARCHIVES_SCHEMA
from wickwork.sources import archives
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.exchange import ExchangeSource, FetchError
from wickwork.sources.exchange_client import ExchangeClient, http_get
from wickwork.sources.feeds import FeedSource
from wickwork.sources.market_data import MarketData
from wickwork.sources.queries import clean_feed, decode_responses


def client(transport):
    return ExchangeClient("https://api.invalid", backoff_seconds=0, transport=transport)


def exchange(folder, refused="nothing", **options):
    """A made-up exchange with a candle for every hour, which also sends one from before the range."""
    hour = HOUR

    def transport(url, timeout):
        if refused in url:
            return 503, "[]"
        query = parse_qs(urlsplit(url).query)
        start, end = (
            int(datetime.fromisoformat(query[name][0]).timestamp())
            for name in ("start", "end")
        )
        hours = range(end // hour, start // hour - 2, -1)
        return 200, json.dumps([[number * hour, 1, 2, 1, 2, 3] for number in hours])

    return ExchangeSource(
        client(transport), str(folder / "responses"), connections=2, **options
    )


@pytest.mark.parametrize("candles_per_call", [7, 300])
def test_slices_fetch_every_hour_once(spark, tmp_path, candles_per_call):
    table = CandleTable(spark, str(tmp_path / "candles"))
    source = exchange(tmp_path, candles_per_call=candles_per_call)
    assert (
        loads.load(table, source, end=START + 99 * HOUR, defaults=DEFAULTS).fetched
        == 2 * 100
    )
    assert loads.load(table, source, defaults=DEFAULTS).fetched == 2 * 92
    assert collect_sorted_rows(table.totals(), "product", "n_candles") == [
        ("AAA-USD", 192),
        ("BBB-USD", 192),
    ]


def test_an_exchange_is_read_up_to_the_present_for_named_products(spark, tmp_path):
    table = CandleTable(spark, str(tmp_path / "candles"))
    source = exchange(tmp_path, history=5 * HOUR - 1)
    assert loads.load(table, source, ["P"]).loaded == 5
    with pytest.raises(ValueError, match="name the products"):
        loads.load(table, source)


def test_every_candle_of_a_dirty_answer_is_loaded_skipped_or_counted_as_outside(
    spark, tmp_path
):
    # A made-up answer: one good candle, one from before the slice, and four spoiled ones.
    body = f'[[{START},1,2,1,2,3],[{START - HOUR},1,2,1,2,3],[{START},"1",2,1,2,3],[{START},1,2,1,2,NaN],null,{{}}]'
    source = ExchangeSource(
        client(lambda url, timeout: (200, body)), str(tmp_path / "responses")
    )
    result = loads.load(
        CandleTable(spark, str(tmp_path / "candles")), source, ["P"], START, START
    )
    assert collect_sorted_rows(result.products, "fetched", "skipped", "stored") == [
        (5, 4, 1)
    ]
    outside = spark.read.parquet(
        *map(str, (tmp_path / "responses" / "_outside_slice").iterdir())
    )
    assert collect_sorted_rows(outside) == [("P", 6, 1)]


def test_side_outputs_list_what_was_left_out(spark, tmp_path):
    candles = [[START, 1, 2, 1, 2, 3], [START, 2, 1, 1, 2, 3], None]
    raw = [(seq, "P", utc_datetime(END), candle) for seq, candle in enumerate(candles)]
    answers = [(200, "[]"), (200, "["), (503, "[]"), (None, None)]
    calls = [
        (number, "P", "a", "z", HOUR, utc_datetime(END), *answer)
        for number, answer in enumerate(answers)
    ]
    folder = write_market_data(tmp_path, raw_candles=raw, api_responses=calls)

    def output(query, name):
        query(spark, folder, f"{folder}/{query.__name__}")
        return spark.read.parquet(f"{folder}/{query.__name__}/{name}")

    assert collect_sorted_rows(output(clean_feed, "skipped")) == [("P", 2)]
    assert collect_sorted_rows(
        output(quarantine_rejects, "quarantine"), "seq", "candle"
    ) == [(1, candles[1]), (2, None)]
    for query in (decode_responses, response_load):
        failed = collect_sorted_rows(
            output(query, "failed_responses"), "response_id", "outcome"
        )
        assert failed == [(1, "bad_body"), (2, "http_error"), (3, "no_answer")]


def test_a_failed_fetch_is_landed_but_changes_nothing(spark, tmp_path):
    table = CandleTable(spark, str(tmp_path / "candles"))
    with pytest.raises(FetchError, match="BBB-USD"):
        run(
            table,
            exchange(tmp_path, refused="BBB-USD"),
            str(tmp_path / "reports"),
            end=START,
            defaults=DEFAULTS,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["responses"]
    landed = spark.read.parquet(str(tmp_path / "responses"))
    assert (
        collect_sorted_rows(landed, "product", "http_status")
        == [("AAA-USD", 200)] + [("BBB-USD", 503)] * 4
    )


@pytest.mark.parametrize(
    ("answers", "attempts"),
    [
        ([(None, None), (429, ""), (200, "[]")], 3),
        ([(200, "[[1,2"), (200, "[]")], 2),
        ([(404, "{}"), (200, "[]")], 1),
        ([(500, "")] * 9, 4),
    ],
)
def test_only_passing_failures_are_retried(answers, attempts):
    urls, remaining = [], iter(answers)

    def transport(url, timeout):
        urls.append(url)
        return next(remaining)

    assert len(list(client(transport).call("A/B ", "s+", "e", HOUR))) == attempts
    assert set(urls) == {
        "https://api.invalid/products/A%2FB%20/candles?start=s%2B&end=e&granularity=3600"
    }


def test_http_failures_become_answers(monkeypatch):
    failures = iter(
        [
            urllib.error.HTTPError("url", 429, "", {}, io.BytesIO(b"wait")),
            TimeoutError(),
        ]
    )

    def urlopen(request, timeout):
        raise next(failures)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert [http_get("https://api.invalid", 1) for _ in range(2)] == [
        (429, "wait"),
        (None, None),
    ]


def test_a_scan_does_not_depend_on_the_slice_length(spark, odd_folder):
    source = FeedSource(MarketData(spark, odd_folder).raw_candles)
    scans = [
        collect_sorted_rows(source.scan([], slice_seconds=length), "seq", "product")
        for length in (17, HOUR, 10**9)
    ]
    assert scans[0] == scans[1] == scans[2]
    assert {product for _, product in scans[0]} == {"AAA-USD", "BBB-USD"}
    assert source.scan(start=END, end=START).isEmpty()
    with pytest.raises(ValueError, match="3600 s candles"):
        source.scan(granularity=60)


def test_an_unreadable_part_fails_the_scan(spark, tmp_path):
    (tmp_path / "raw_candles.parquet").write_text("made-up text that is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        FeedSource(MarketData(spark, str(tmp_path)).raw_candles).scan().collect()


def test_the_archive_keeps_every_element_of_the_last_usable_attempt(spark, tmp_path):
    # Made-up elements, all but the first spoiled on purpose.
    elements = [
        f"[{START},1,2.5,1,2,0]",
        f'[{START},"1",NaN,true,[1],null]',
        "null",
        '"a\\"b"',
        '{"x":1}',
    ]
    attempts = [
        ("a", 200, "[[1]]"),
        ("a", 200, f"[{','.join(elements)}]"),
        ("a", 500, "[]"),
        ("b", 200, "["),
    ]
    rows = [
        (n, "P", start, "z", HOUR, utc_datetime(END), *answer)
        for n, (start, *answer) in enumerate(attempts)
    ]
    products = create_df(spark, "product string", [("P",), ("Q",)])

    summary = replays.archive_responses(
        create_df(spark, API_RESPONSES_SCHEMA, rows), products, str(tmp_path)
    )
    assert collect_sorted_rows(summary) == [("P", 2, 1, 5), ("Q", 0, 0, 0)]
    archived = archives.read_archive_lines(spark, str(tmp_path / "archive"))
    assert collect_sorted_rows(archived, "pos", "element") == list(enumerate(elements))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "failed_requests")), "range_start"
    ) == [("b",)]


def test_archive_files_replay_with_the_newest_winning(spark, tmp_path):
    texts = {
        "z.json": json.dumps(
            {"P": [[START, 1, 2, 1, 1, 0], [END, 1, 2, 1, 1, 0]]}, indent=2
        ),
        "a.json": json.dumps({"P": [[START, 1, 2, 1, 2, 0]], "Q": []}, indent=2),
        "cut.json": '{"P": [[',
    }
    for age, (name, text) in enumerate(texts.items()):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (START + age, START + age))
    table = CandleTable(spark, str(tmp_path / "candles"))
    documents = archives.read_archive_documents(spark, f"{tmp_path}/*.json")
    replays.replay_archives(table, documents, str(tmp_path))
    assert collect_sorted_rows(table.read(), "timestamp", "close") == [
        (START, 2),
        (END, 1),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "unreadable_archives"))
        .first()
        .file.endswith("cut.json")
    )


def test_nothing_of_a_refused_archive_is_loaded(spark, tmp_path):
    documents = [
        {"P": [[START, 1, 2, 1, 1, 0], []]},
        {"P": [[START, 1, 2, 1, 2, 0]], "Q": [7]},
    ]
    rows = [
        (number, utc_datetime(START + number), json.dumps(document))
        for number, document in enumerate(documents)
    ]
    table = CandleTable(spark, str(tmp_path / "candles"))
    verdicts = replays.replay_archives_strictly(
        table, create_df(spark, RAW_ARCHIVES_SCHEMA, rows), str(tmp_path)
    )
    assert collect_sorted_rows(verdicts) == [
        (0, "loaded", 2, 0, 1),
        (1, "malformed", 2, 1, 0),
    ]
    assert collect_sorted_rows(table.read(), "product", "close") == [("P", 1)]
