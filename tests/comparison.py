"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

from collections.abc import Callable

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tests.builders import TABLE_SCHEMAS
from wickwork.sql import get_equivalent_sql

# These values are copied or rounded, so they must match exactly. Other doubles depend on summation order.
EXACT_COLUMNS = {
    "open",
    "high",
    "low",
    "close",
    "price",
    "ts",
    "avg_price",
    "price_change",
    "price_change_pct",
}

# Subtracting nearly equal numbers loses precision, so scale the absolute tolerance by the source column.
TOLERANCE_SCALE_COLUMNS = {
    "macd": "ema_26",
    "signal": "ema_26",
    "sd_close": "mean_close",
    "lower_band": "mean_close",
}


def run_reference_query(query: Callable, folder: str) -> pa.Table:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return pa.table(connection.sql(get_equivalent_sql(query)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    non_float_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in non_float_cols + float_cols]
    left, right = (
        table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
        for table in (actual, expected)
    )

    pd.testing.assert_frame_equal(
        left[non_float_cols], right[non_float_cols], check_exact=True
    )
    for name in float_cols:
        atol = (
            1e-12 * right[TOLERANCE_SCALE_COLUMNS[name]].to_numpy()
            if name in TOLERANCE_SCALE_COLUMNS
            else 0.0
        )
        rtol = 0.0 if name in EXACT_COLUMNS else 1e-9
        is_close = np.isclose(
            left[name], right[name], rtol=rtol, atol=atol, equal_nan=True
        )
        assert (
            is_close.all()
        ), f"{name} differs:\n{left[~is_close].head().T}\n{right[~is_close].head().T}"
        assert actual[name].null_count == expected[name].null_count, name
