"""Helpers for building test DataFrames and market data folders from Python rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickwork import schemas
from wickwork.config import DEFAULTS

START, END = DEFAULTS.start, DEFAULTS.end

TABLE_SCHEMAS = {
    "raw_candles": schemas.RAW_CANDLES_SCHEMA,
    "stored_candles": schemas.STORED_CANDLES_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "raw_archives": schemas.RAW_ARCHIVES_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
    "trades": schemas.TRADES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def utc_datetime(seconds: float, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds, microseconds=micros)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def feed(
    spark: SparkSession, candles: dict[str, list], first_seq: int = 0
) -> DataFrame:
    """Create a raw candles DataFrame from each product's candles, assigning sequence numbers in input order."""
    flattened = [
        (product, candle)
        for product, product_candles in candles.items()
        for candle in product_candles
    ]
    rows = [
        (seq, product, utc_datetime(END), candle)
        for seq, (product, candle) in enumerate(flattened, first_seq)
    ]
    return create_df(spark, schemas.RAW_CANDLES_SCHEMA, rows)


def write_market_data(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the market data tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def list_data_files(folder: Path) -> set[Path]:
    """Return the paths of all Parquet data files written to the table in ``folder``."""
    return set(folder.glob("data/*/*/*/*.parquet"))


@contextmanager
def rows_written(folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with every row the block wrote to the table in ``folder``."""
    existing_files, rows = list_data_files(folder), []
    yield rows
    assert existing_files <= list_data_files(folder)
    rows += [
        row
        for path in list_data_files(folder) - existing_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
