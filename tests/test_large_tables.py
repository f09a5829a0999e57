"""Tests for shuffle behaviour of upserts, reads and streams on tables too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import START, feed, create_df, collect_sorted_rows
from wickwork.config import DAY
from wickwork.operators.frames import with_bloom_match
from wickwork.schemas import CANDLE_COLUMNS
from wickwork.sources.tables import ParquetTable
from wickwork.streaming.candles import CandleLoad
from wickwork.streaming.job import Recording

ROW_SCHEMA = "product string, timestamp bigint, value double"


@pytest.fixture
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(large, monkeypatch, capsys) -> list[str]:
    """Capture the input columns of each shuffle in the most recent write's query plan."""
    df_class = type(large.range(0))
    shuffle_inputs = []
    get_writer = df_class.write.fget

    def capture_shuffles(df):
        df.explain("formatted")
        shuffle_inputs[:] = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_shuffles))
    return shuffle_inputs


def test_streaming_upsert_does_not_shuffle_stored_prices(large, shuffles, tmp_path):
    job = CandleLoad(large, str(tmp_path))
    for seq in range(3):
        job._upsert(feed(large, {"P": [[START, 1, 9, 2, 3, seq]]}, seq))
    # Full candle rows are shuffled twice: to deduplicate the batch and to partition the output files.
    full_row_shuffles = [
        columns
        for columns in shuffles
        if "_old#" in columns or columns.count("#") >= len(CANDLE_COLUMNS)
    ]
    assert len(full_row_shuffles) == 2
    assert collect_sorted_rows(job.result(), "volume") == [(2.0,)]


def test_compaction_shuffles_once(large, shuffles, tmp_path):
    table = ParquetTable(large, str(tmp_path), ROW_SCHEMA, ["product", "timestamp"])
    for value in (1.0, 2.0):
        table.upsert(create_df(large, ROW_SCHEMA, [("a", START, value)]))
    table.compact()
    assert len(shuffles) == 1
    assert collect_sorted_rows(table.read()) == [("a", START, 2.0)]


def test_updated_deleted_and_reinserted_keys_match_across_key_types(large, tmp_path):
    table = ParquetTable(large, str(tmp_path), ROW_SCHEMA, ["product", "timestamp"])
    unchanged = [(None, START, 0.0), ("a", START + 1, 0.0), ("a", START + DAY, 0.0)]
    table.append(
        create_df(large, ROW_SCHEMA, [*unchanged, ("b", START, 0.0), ("a", START, 0.0)])
    )
    table.replace(
        table.read().filter("product = 'b'"), create_df(large, ROW_SCHEMA, [])
    )
    for value in (1.0, 2.0):
        table.upsert(
            create_df(
                large,
                ROW_SCHEMA.replace("bigint", "int"),
                [("a", START, value), ("b", START, 0.0)],
            )
        )
    expected = [unchanged[0], ("a", START, 2.0), *unchanged[1:], ("b", START, 0.0)]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = with_bloom_match(
        spark.range(1_000_000), spark.range(0, 1_000_000, 2), [F.col("id")], "flag"
    )
    (_, true_positives), (_, false_positives) = collect_sorted_rows(
        flagged_df.groupBy(F.expr("id % 2 odd")).agg(F.count_if("flag").alias("n"))
    )
    assert true_positives == 500_000 and false_positives < 1_000


@pytest.mark.parametrize("partitions", [1, 5])
def test_unordered_rows_are_all_delivered_in_batches_without_shuffle(
    large, shuffles, tmp_path, partitions
):
    recording = Recording(large.range(0, 100, 1, partitions), [], str(tmp_path))
    batch_count = 1
    while recording.deliver():
        batch_count += 1
    assert batch_count >= 3 and not shuffles
    assert collect_sorted_rows(large.read.parquet(recording.landing.path)) == [
        (n,) for n in range(100)
    ]
