"""Tests for Parquet table keys, partitioning and crash recovery."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import START, create_df, collect_sorted_rows, rows_written
from wickwork.config import DAY
from wickwork.sources import tables
from wickwork.sources.tables import Layout, ParquetTable

ROW_SCHEMA = "product string, timestamp bigint, value double"
OCTOBER = START - 30 * DAY
NOVEMBER = START
DECEMBER = START + 30 * DAY
INITIAL_ROWS = [("a", OCTOBER, 1.0), ("a", NOVEMBER, 2.0), ("b", NOVEMBER, 3.0)]


class SimulatedCrash(Exception):
    pass


def crash(*_):
    raise SimulatedCrash


def open_table(spark, path, **options):
    return ParquetTable(
        spark, str(path), f"{ROW_SCHEMA} NOT NULL", ["product", "timestamp"], **options
    )


@pytest.fixture
def table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty_and_empty_batch_writes_nothing(spark, tmp_path):
    table = open_table(spark, tmp_path / "missing")
    table.upsert(table.read())
    table.append(table.read())
    assert table.read().dtypes == [
        ("product", "string"),
        ("timestamp", "bigint"),
        ("value", "double"),
    ]
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


@pytest.mark.parametrize("partitioned_by", [[], ["part"]])
def test_plain_parquet_is_rejected_on_open_but_can_be_imported(
    spark, tmp_path, partitioned_by
):
    plain_path = str(tmp_path / "plain")
    create_df(spark, ROW_SCHEMA, INITIAL_ROWS).withColumn(
        "part", Layout().partition()
    ).write.parquet(plain_path, None, partitioned_by)
    with pytest.raises(ValueError, match="holds plain Parquet"):
        open_table(spark, plain_path)
    table = open_table(spark, tmp_path / "table")
    table.append(spark.read.parquet(plain_path))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_upsert_writes_only_new_and_changed_rows_and_is_idempotent(
    spark, table, tmp_path
):
    batch = create_df(
        spark,
        ROW_SCHEMA,
        [("a", OCTOBER, 1.0), ("a", NOVEMBER, 9.0), ("c", DECEMBER, 4.0)],
    )
    for expected in ([4.0, 9.0], []):
        with rows_written(tmp_path) as written:
            table.upsert(batch)
        assert sorted(row["value"] for row in written) == expected
        assert collect_sorted_rows(table.read(), "product", "value") == [
            ("a", 1.0),
            ("a", 9.0),
            ("b", 3.0),
            ("c", 4.0),
        ]
    assert len(list((tmp_path / "data").iterdir())) == 2


def test_sparse_upsert_does_not_rewrite_whole_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    df = spark.range(8_640).selectExpr("'a' product", "id * 3600 timestamp")
    table.append(df.withColumn("value", F.lit(0.0)))
    with rows_written(tmp_path) as written:
        table.upsert(
            df.filter(F.col("timestamp") % (31 * DAY) == 0).withColumn(
                "value", F.lit(1.0)
            )
        )
    assert len(written) == 12
    assert tuple(table.read().agg(F.count("*"), F.sum("value")).first()) == (8_640, 12)


def test_not_null_violation_fails_write_and_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="value must not be null"):
        table.upsert(create_df(spark, ROW_SCHEMA, [("a", NOVEMBER, None)]))
    table.recover()
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize("label", ["add one", 0])
def test_labelled_write_is_idempotent(table, label):
    for _ in range(2):
        table.upsert(table.read().withColumn("value", F.col("value") + 1), label)
    assert collect_sorted_rows(table.read(), "value") == [(2.0,), (3.0,), (4.0,)]


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.upsert])
def test_interrupted_write_is_invisible_until_recovered(spark, table, tmp_path, write):
    new_rows = [("c", OCTOBER, 4.0), ("c", NOVEMBER, 5.0), ("c", DECEMBER, 6.0)]
    with pytest.raises(SimulatedCrash):
        write(
            open_table(spark, tmp_path, before_commit=crash),
            create_df(spark, ROW_SCHEMA, new_rows),
        )
    assert collect_sorted_rows(open_table(spark, tmp_path).read()) == INITIAL_ROWS
    table.recover()
    table.recover()
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert table.unused_folders() == []


def test_interrupted_upsert_causes_no_data_loss(spark, table, tmp_path):
    with pytest.raises(SimulatedCrash):
        open_table(spark, tmp_path, before_commit=crash).upsert(
            create_df(spark, ROW_SCHEMA, [("a", NOVEMBER, 9.0)])
        )
    snapshot = table.read()
    table.upsert(create_df(spark, ROW_SCHEMA, [("b", NOVEMBER, 8.0)]))
    assert collect_sorted_rows(table.read(), "product", "value") == [
        ("a", 1.0),
        ("a", 9.0),
        ("b", 8.0),
    ]
    assert collect_sorted_rows(snapshot) == INITIAL_ROWS


def test_replace_can_empty_a_partition(spark, table):
    table.replace(
        table.read(["2025-11"]), create_df(spark, ROW_SCHEMA, [("a", DECEMBER, 2.0)])
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", OCTOBER, 1.0),
        ("a", DECEMBER, 2.0),
    ]
    table.compact()
    assert table.partitions() == ["2025-10", "2025-12"]


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, table):
    table.upsert(
        create_df(spark, ROW_SCHEMA, [("a", NOVEMBER - 1, 0.0), ("b", NOVEMBER, 7.0)])
    )
    table.compact(start=NOVEMBER)
    (november_file,) = table.read(["2025-11"]).inputFiles()
    assert [row.value for row in spark.read.parquet(november_file).collect()] == [
        0.0,
        2.0,
        7.0,
    ]
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize("revised_bytes", [0, 10**9])
def test_reads_return_latest_rows_after_random_writes_and_compactions(
    spark, tmp_path, monkeypatch, revised_bytes
):
    monkeypatch.setattr(tables, "MAX_PIECES", 6)
    monkeypatch.setattr(tables, "REVISED_BYTES", revised_bytes)
    table = open_table(spark, tmp_path)
    rng = Random(2)
    table.append(
        spark.range(8_000 if revised_bytes else 1).selectExpr(
            "'old' product", "id timestamp", "rand() value"
        )
    )
    for _ in range(7):
        rows = [
            ("new", key, float(rng.randrange(2)))
            for key in sorted(rng.sample(range(12), 7))
        ]
        table.replace(
            table.read().filter("product = 'new'"), create_df(spark, ROW_SCHEMA, rows)
        )
        assert collect_sorted_rows(table.read().filter("product = 'new'")) == rows
        assert len(table.version.pieces) < 6
    assert (table.version.pieces[0].version == 1) == bool(revised_bytes)


@pytest.mark.parametrize(
    "layout", [Layout("day"), Layout("year", shards=3), Layout(None, shards=2)]
)
def test_table_retains_original_partition_layout(spark, tmp_path, layout):
    stale_table = open_table(spark, tmp_path)
    open_table(spark, tmp_path, layout=layout).upsert(
        create_df(spark, ROW_SCHEMA, INITIAL_ROWS)
    )
    table = open_table(spark, tmp_path)
    table.upsert(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))
    assert table.layout == layout
    assert (
        collect_sorted_rows(table.read(table.partitions(OCTOBER, NOVEMBER)))
        == INITIAL_ROWS
    )
    with pytest.raises(ValueError, match="was not written with"):
        stale_table.append(create_df(spark, ROW_SCHEMA, INITIAL_ROWS))


def test_larger_tables_use_finer_partitioning():
    layouts = [Layout.for_size(size) for size in (10**9, 10**12, 10**14)]
    assert layouts == [Layout("month"), Layout("day"), Layout("day", shards=23)]
