"""Time range operators that avoid a per-key cross join between ranges and rows.

Ranges have integer ``start`` and ``end`` columns, both inclusive. Most operators here use a
sweep line: they sort range boundaries and points into one series and compute running sums over it,
so their cost scales with the number of points plus the number of ranges, regardless of overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, WEEK
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    alias_columns,
    salted_join,
    salted_conditional_join,
    union_all,
)
from wickwork.operators.series import SeriesSpec, running_sum, with_next, with_previous
from wickwork.runtime import materialize, with_size_stats

# Sort order for events with the same timestamp.
_OPENING, _POINT, _CLOSING = 0, 1, 2


def _event_series(keys: Sequence[str]) -> SeriesSpec:
    return SeriesSpec(tuple(keys), ("_at", "_event"), DAY)


def _boundary_events(ranges: DataFrame) -> DataFrame:
    """Explode each range into start and end events, dropping ranges with ``start > end``.

    ``_change`` is the event's change to the number of open ranges.
    """

    def build_event(boundary_col: str, event_type: int, delta: int) -> Column:
        event_time = F.col(boundary_col).cast("double")
        return F.struct(
            *alias_columns(
                _at=event_time, _event=F.lit(event_type), _change=F.lit(delta)
            )
        )

    boundaries = F.array(
        build_event("start", _OPENING, 1), build_event("end", _CLOSING, -1)
    )
    return ranges.filter(F.col("start") <= F.col("end")).select(
        "*", F.inline(boundaries)
    )


def mark_covered(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], point_time: Column
) -> DataFrame:
    """Add a ``covered`` flag: whether any range with the same key contains ``point_time``.

    Points that share a key and a time should be aggregated first.
    """
    boundaries = (
        _boundary_events(ranges)
        .groupBy(*keys, "_at", "_event")
        .agg(F.sum("_change").alias("_change"))
    )
    point_events = points.withColumns(
        {"_at": point_time, "_event": F.lit(_POINT), "_change": F.lit(0)}
    )
    return (
        running_sum(
            union_all([point_events, boundaries]),
            _event_series(keys),
            _depth=F.col("_change"),
        )
        .filter(F.col("_event") == _POINT)
        .select(*points.columns, (F.col("_depth") > 0).alias("covered"))
    )


def count_in_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    point_time: Column,
    range_id_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Sum ``count_cols`` over the points in each range, grouped by ``range_id_col``.

    A range's total is the running sum at its end minus the running sum just before its start.
    Ranges with ``start > end`` are dropped.
    """
    join_keys = [*keys, "_at", "_event"]
    boundaries = _boundary_events(ranges)
    point_events = points.select(
        *keys, *alias_columns(_at=point_time, _event=F.lit(_POINT)), *count_cols
    )
    timeline = union_all([point_events, boundaries.select(*join_keys).distinct()])
    count_exprs = {name: F.coalesce(name, F.lit(0)) for name in count_cols}
    totals = running_sum(timeline, _event_series(keys), **count_exprs).filter(
        F.col("_event") != _POINT
    )
    return (
        salted_join(
            boundaries, totals, join_keys, range_id_col, "left", SMALL_SALT_COUNT
        )
        .groupBy(range_id_col)
        .agg(
            *(F.sum(-F.col("_change") * F.col(name)).alias(name) for name in count_cols)
        )
    )


def uncovered_ranges(
    ranges: DataFrame, keys: Sequence[str], covers: Column
) -> DataFrame:
    """Return the maximal intervals left after merging ranges and subtracting those matching ``covers``."""
    series = SeriesSpec(tuple(keys), ("second",), WEEK)
    delta = F.col("_change")
    depth_deltas = materialize(
        _boundary_events(ranges)
        .groupBy(
            *keys,
            F.when(delta > 0, F.col("start"))
            .otherwise(F.col("end") + 1)
            .alias("second")
        )
        .agg(
            *alias_columns(
                step=F.sum(delta), cover_step=F.sum(F.when(covers, delta).otherwise(0))
            )
        )
    )
    depth = F.col("depth")
    cover_depth = F.col("cover")
    is_uncovered = (depth > 0) & (cover_depth == 0)
    was_uncovered = (depth > F.col("step")) & (cover_depth == F.col("cover_step"))
    transitions = (
        running_sum(
            depth_deltas, series, depth=F.col("step"), cover=F.col("cover_step")
        )
        .filter(is_uncovered != was_uncovered)
        .select(*keys, "second", is_uncovered.alias("bare"))
    )
    return (
        with_previous(transitions, series, start="second")
        .filter(~F.col("bare"))
        .select(*keys, "start", (F.col("second") - 1).alias("end"))
    )


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    salt_by: str,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Left join each row to the latest quote for its key that is at most ``tolerance`` seconds old.

    Both sides need a ``timestamp`` column, which must be unique per key in ``quotes``. A quote is
    valid until the next one or until it expires, and is exploded into every time bucket that its
    validity period overlaps. This turns the lookup into an equi-join distributed across time
    buckets, with at most one match per row. The join is salted by ``salt_by`` to reduce skew when
    many rows share a key and time.
    """
    valid_from = F.col("_since")
    validity_periods = with_size_stats(
        with_next(
            quotes, SeriesSpec(tuple(keys), ("timestamp",), WEEK), _next="timestamp"
        )
        .withColumnRenamed("timestamp", "_since")
        .withColumn("_until", F.least(F.col("_next") - 1, valid_from + tolerance))
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    floor_div(valid_from, bucket_seconds),
                    floor_div(F.col("_until"), bucket_seconds),
                )
            ),
        )
    )
    bucketed = df.withColumn("_bucket", floor_div(F.col("timestamp"), bucket_seconds))
    join_condition = F.col("timestamp").between(valid_from, F.col("_until"))
    joined = salted_conditional_join(
        bucketed, validity_periods, [*keys, "_bucket"], salt_by, join_condition, "left"
    )
    return joined.select(*dict.fromkeys(df.columns + quotes.columns))
