"""Test that scratch tables are retained while needed and that cleanup removes nothing else."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import START, feed, create_df, collect_sorted_rows
from wickwork.config import HOUR
from wickwork.operators.graph import connected_components
from wickwork.plans.loads import backfill, load
from wickwork.runtime import (
    run_concurrently,
    materialize,
    scratch_root,
    scratch_scope,
    rolling_materializer,
)
from wickwork.schemas import LOAD_REQUESTS_SCHEMA
from wickwork.sources.candle_table import CandleTable
from wickwork.sources.feeds import FeedSource


@pytest.fixture
def new_tables(spark) -> Callable[[], int]:
    """Return a function that counts new scratch tables and asserts that pre-existing ones remain."""
    root = Path(scratch_root(spark))
    initial_paths = set(root.iterdir())

    def count_new_tables() -> int:
        assert initial_paths <= (current_paths := set(root.iterdir()))
        return len(current_paths - initial_paths)

    return count_new_tables


def test_scope_removes_only_its_own_tables(spark, new_tables):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        with scratch_scope():
            run_concurrently(
                spark, lambda: materialize(outer_df), lambda: materialize(unscoped_df)
            )
            assert new_tables() == 4
        assert materialize(outer_df).count() == 2
        assert new_tables() == 3
    assert (new_tables(), unscoped_df.count()) == (1, 1)


def test_failed_iteration_retains_previous_checkpoint_until_scope_exit(
    spark, new_tables
):
    with pytest.raises(RuntimeError, match="given up"), scratch_scope():
        checkpoint = rolling_materializer()
        state_df = checkpoint(spark.range(3))
        with pytest.raises(PySparkException, match="made-up failure"):
            checkpoint(
                state_df.select(
                    F.raise_error("made-up failure").cast("long").alias("id")
                )
            )
        assert state_df.count() == 3
        raise RuntimeError("given up")
    assert new_tables() == 0


def test_connected_components_retains_only_final_iteration(spark, new_tables):
    roots_df = connected_components(
        spark.range(12).selectExpr("id as a", "id + 1 as b")
    )
    assert new_tables() == 1
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 13)]


def test_loads_clean_up_scratch_tables_and_counts_remain_readable(
    spark, tmp_path, new_tables
):
    table = CandleTable(spark, str(tmp_path))
    older_df, newer_df = (
        feed(spark, {"P": [[time, 1, 2, 1, 2, 5]]}) for time in (START, START + HOUR)
    )
    first = load(table, FeedSource(newer_df))
    requests_df = create_df(
        spark, LOAD_REQUESTS_SCHEMA, [(1, ["P"], "2025-11-17", None, False)]
    )
    second = backfill(table, older_df, requests_df, str(tmp_path / "requests"))
    assert new_tables() == 0
    assert [
        collect_sorted_rows(result.products, "product", "stored")
        for result in (first, second)
    ] == [[("P", 1)], [("P", 2)]]
