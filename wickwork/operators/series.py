"""Ordered window calculations per key that never put a key's whole history into one task.

A plain ``Window.partitionBy("product")`` sorts all rows of a product on one core. Here each series
is split into blocks of consecutive rows. Windows run within the blocks, in parallel, and only a small
summary of each block passes through a window over the whole key. Results equal those of the plain
window.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.config import WEEK
from wickwork.runtime import materialize

BLOCK_COLUMN = "_block"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned and ordered into series.

    ``keys`` identify a series and ``order`` sorts it; none of these columns may be null. The first
    ``order`` column is numeric, and ``span`` is the block width in its units. ``span=None`` keeps
    each series in a single block, for series that are known to be short. With ``in_ranges``, running
    aggregates range-partition their output by key and block, which avoids a global sort.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    span: int | None
    in_ranges: bool = False

    def split(self, rows: DataFrame) -> DataFrame:
        """Add the block ID column.

        Operators call this themselves. Calling it beforehand makes them keep the column, so that a
        chain of operators on the same series shares one shuffle.
        """
        if BLOCK_COLUMN in rows.columns:
            return rows
        block_id = F.floor(F.col(self.order[0]) / self.span) if self.span else F.lit(0)
        # When rows are joined to their block's summary, the optimizer would add this not-null filter to
        # the summary side only, which would stop the two sides from reusing the upstream shuffle.
        keys_not_null = reduce(
            operator.and_,
            (F.col(name).isNotNull() for name in (*self.keys, BLOCK_COLUMN)),
        )
        return rows.withColumn(BLOCK_COLUMN, block_id).filter(keys_not_null)

    def split_evenly(self, rows: DataFrame) -> DataFrame:
        """Range-partition into evenly sized blocks, for series where any number of rows may share a timestamp."""
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))

    @property
    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


# A product has at most one candle per second, so a block has at most 2.4 million rows (672 if
# they are hourly), and a century of history has 1,305 blocks.
PRODUCT_HISTORY = SeriesSpec(("product",), ("timestamp",), 4 * WEEK)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(rows: DataFrame, series: SeriesSpec, **values: Column) -> DataFrame:
    """Add the sum of each value from the start of the series through the current row."""
    return _running_aggregate(rows, series, values, F.sum)


def running_max(rows: DataFrame, series: SeriesSpec, **values: Column) -> DataFrame:
    """Add the maximum of each value from the start of the series through the current row."""
    return _running_aggregate(rows, series, values, F.max)


def _running_aggregate(
    rows: DataFrame, series: SeriesSpec, values: dict[str, Column], agg_func: Aggregate
) -> DataFrame:
    """Add running aggregates, seeding each block with a carry row that aggregates all earlier blocks.

    The carry row's order columns are null, so it sorts first.
    """
    block_key = [*series.keys, BLOCK_COLUMN]
    block_rows = series.split(rows).withColumns(values)
    if series.span:
        preceding_blocks = series.across_blocks.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_rows = (
            block_rows.groupBy(*block_key)
            .agg(*(agg_func(name).alias(name) for name in values))
            .withColumns(
                {name: agg_func(name).over(preceding_blocks) for name in values}
            )
        )
        block_rows = block_rows.unionByName(carry_rows, allowMissingColumns=True)
    if series.in_ranges:
        block_rows = block_rows.repartitionByRange(*block_key)
    return (
        block_rows.withColumns(
            {
                name: agg_func(name).over(cumulative_window(series.within_block))
                for name in values
            }
        )
        .filter(F.col(series.order[0]).isNotNull())
        .select(*dict.fromkeys([*rows.columns, *values]))
    )


def with_lookback(
    rows: DataFrame,
    series: SeriesSpec,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns from ``build_columns`` that read at most ``lookback`` preceding rows.

    Each block is padded with the ``lookback`` rows that precede it, even if they span several blocks.
    """
    window_cols = build_columns(series.within_block)
    block_rows = series.split(rows)
    padded = block_rows.withColumn("_borrowed", F.lit(False))
    if series.span:
        overlap_rows = _block_overlap_rows(block_rows, series, lookback)
        padded = padded.unionByName(overlap_rows.withColumn("_borrowed", F.lit(True)))
    result = padded.withColumns(window_cols).filter(~F.col("_borrowed"))
    return result.select(*dict.fromkeys([*rows.columns, *window_cols]))


def _block_overlap_rows(
    block_rows: DataFrame, series: SeriesSpec, lookback: int
) -> DataFrame:
    block_key = [*series.keys, BLOCK_COLUMN]
    value_cols = [name for name in block_rows.columns if name not in block_key]
    newest_first = Window.partitionBy(*block_key).orderBy(*map(F.desc, series.order))
    # Spark applies this limit map-side, so only the last rows of each block are shuffled.
    tails = (
        block_rows.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") <= lookback)
        .groupBy(*block_key)
        .agg(F.sort_array(F.collect_list(F.struct("_age", *value_cols))).alias("_tail"))
    )
    preceding_tails = F.collect_list("_tail").over(
        series.across_blocks.rowsBetween(-lookback, -1)
    )
    return (
        tails.withColumn(
            "_before", F.slice(F.flatten(F.reverse(preceding_tails)), 1, lookback)
        )
        .select(*block_key, F.inline("_before"))
        .drop("_age")
    )


def with_previous(rows: DataFrame, series: SeriesSpec, **sources: str) -> DataFrame:
    """Add the preceding row's value of each source column, null on the first row."""
    return with_lookback(
        rows,
        series,
        1,
        lambda window: {
            name: F.lag(source).over(window) for name, source in sources.items()
        },
    )


def with_next(rows: DataFrame, series: SeriesSpec, **sources: str) -> DataFrame:
    """Add the following row's value of each source column. All order columns must be numeric."""
    if not series.span:
        return with_lookback(
            rows,
            series,
            0,
            lambda window: {
                name: F.lead(source).over(window) for name, source in sources.items()
            },
        )
    negated = {f"_minus_{name}": -F.col(name) for name in series.order}
    reversed_series = SeriesSpec(series.keys, tuple(negated), series.span)
    return with_previous(
        rows.drop(BLOCK_COLUMN).withColumns(negated), reversed_series, **sources
    ).drop(*negated)


def unchanged(name: str) -> Callable[[Aggregate], Column]:
    """Return a :func:`collapse_runs` predicate that continues a run while column ``name`` is unchanged."""
    return lambda previous: previous(name).eqNullSafe(F.col(name))


def collapse_runs(
    rows: DataFrame,
    series: SeriesSpec,
    continues_run: Callable[[Aggregate], Column],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row (gaps and islands).

    ``continues_run(previous)`` returns whether a row extends the preceding run, where ``previous(name)``
    is a column of the preceding row. ``aggregates`` maps each column to keep to an associative aggregate,
    and must include the order columns and those that ``continues_run`` reads. Both are applied to rows
    within each block, and again to the partial runs at block boundaries. The added column
    ``opens_series`` flags the first run of each series.
    """

    def assign_run_ids(
        df: DataFrame, window: WindowSpec, may_continue: Column
    ) -> DataFrame:
        extends_run = may_continue & continues_run(
            lambda name: F.lag(name).over(window)
        )
        flagged = df.withColumns(
            {
                "_extends": extends_run.eqNullSafe(True),
                "_leads": F.row_number().over(window) == 1,
            }
        )
        return flagged.withColumn(
            "_run", F.count_if(~F.col("_extends")).over(cumulative_window(window))
        )

    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    partial_runs = (
        assign_run_ids(series.split(rows), series.within_block, F.lit(True))
        .withColumn(
            "_trails", F.lead(series.order[0]).over(series.within_block).isNull()
        )
        .groupBy(*series.keys, BLOCK_COLUMN, "_run")
        .agg(
            *agg_exprs,
            F.bool_or("_leads").alias("_first"),
            F.bool_or("_trails").alias("_last"),
        )
    )
    if not series.span:
        return partial_runs.select(
            *series.keys, *aggregates, F.col("_first").alias("opens_series")
        )

    # Interior runs are complete and stay partitioned by block; at most two boundary runs per block go to one task.
    partial_runs = partial_runs.withColumn(
        "_home", F.when(~F.col("_first") & ~F.col("_last"), F.col(BLOCK_COLUMN))
    )
    merge_window = Window.partitionBy(*series.keys, "_home").orderBy(*series.order)
    return (
        assign_run_ids(partial_runs, merge_window, F.col("_first"))
        .groupBy(*series.keys, "_home", "_run")
        .agg(
            *agg_exprs,
            F.bool_or(F.col("_leads") & F.col("_first")).alias("opens_series"),
        )
        .drop("_home", "_run")
    )
