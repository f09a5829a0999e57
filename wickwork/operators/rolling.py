"""Trailing time windows at a constant cost per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div
from wickwork.operators.series import Aggregate, cumulative_window


def aggregate_trailing_halves(
    rows: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    aggregates: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Aggregate each row's window ``(timestamp - window_seconds, timestamp]`` in two halves.

    Time is split into periods of the window's length, so each window is a suffix of the previous period
    (struct ``older``) plus a prefix of the current one (struct ``newer``). Both are running
    aggregates (van Herk, 1992), whereas a sliding frame scans every row of every window. A task
    never needs more than two periods of one key. The caller combines the halves.
    """
    lag, offset = F.col("_lag"), F.col("_phase")
    period_window = Window.partitionBy(*keys, "_period")

    def aggregate_half(window: WindowSpec, periods_ago: int) -> Column:
        fields = (
            agg_func(F.when(lag == periods_ago, F.col(source_col)))
            .over(cumulative_window(window))
            .alias(name)
            for name, (agg_func, source_col) in aggregates.items()
        )
        return F.struct(*fields)

    timestamp = F.col("timestamp")
    return (
        rows.withColumn("_lag", F.explode(F.lit([0, 1])))
        .withColumn("_period", floor_div(timestamp, window_seconds) + lag)
        .withColumn("_phase", F.pmod(timestamp, F.lit(window_seconds)))
        .withColumn(
            "older",
            aggregate_half(period_window.orderBy(offset.desc(), lag), periods_ago=1),
        )
        .filter(lag == 0)
        .withColumn(
            "newer", aggregate_half(period_window.orderBy(offset), periods_ago=0)
        )
        .drop("_lag", "_period", "_phase")
    )
