"""Exact quantiles per key without collecting all of a key's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.operators.series import cumulative_window
from wickwork.runtime import with_size_stats

ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    salt_by: str,
    midpoint: bool = False,
    **levels: float,
) -> DataFrame:
    """Return one row per key with its non-null count ``n`` and each ``name=level`` quantile.

    Quantile q is the value at rank ``ceil(q * n)``. With ``midpoint``, a quantile that falls between
    two values is their mean, as in the usual median.

    The first pass bounds each quantile with a mergeable sketch, using a margin wider than the sketch's
    guaranteed error. The second pass only counts the values outside the bounds, and sorts the few
    distinct values inside. ``salt_by`` salts the join and can be any column that varies within a key.
    """
    if not all(0 < level < 1 for level in levels.values()):
        raise ValueError("every level must lie strictly between 0 and 1")
    margin = 3 / ACCURACY
    bound_levels = [
        min(max(q + offset, 0.0), 1.0)
        for q in levels.values()
        for offset in (-margin, margin)
    ]
    values = rows.select(*keys, salt_by, F.col(value).alias("_value")).dropna(
        subset="_value"
    )
    bounds = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_value", bound_levels, ACCURACY).alias("_edges"),
    )

    value_col = F.col("_value")
    level_index = F.col("_level")
    side = (
        F.when(value_col < F.get("_edges", 2 * level_index), -1)
        .when(value_col > F.get("_edges", 2 * level_index + 1), 1)
        .otherwise(0)
    )
    rank_window = Window.partitionBy(*keys, level_index).orderBy("_side", "_inside")
    ranked = (
        salted_join(values, with_size_stats(bounds), keys, salt_by)
        .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
        .withColumn("_side", side)
        .groupBy(
            *keys,
            "n",
            level_index,
            "_side",
            F.when(F.col("_side") == 0, value_col).alias("_inside"),
        )
        .agg(F.count("*").alias("_copies"))
        .repartition(*keys)
        .withColumn("_through", F.sum("_copies").over(cumulative_window(rank_window)))
    )

    def value_at_rank(index: int, rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("_through") - F.col("_copies") + 1, F.col("_through")
        )
        value_or_error = F.coalesce(
            "_inside", F.raise_error("a quantile lies outside its bracket")
        )
        return F.max(F.when((level_index == index) & contains_rank, value_or_error))

    def compute_quantile(index: int, q: float) -> Column:
        numerator, denominator = Fraction(str(q)).as_integer_ratio()
        lower = value_at_rank(
            index, floor_div(F.col("n") * numerator + denominator - 1, denominator)
        )
        if not midpoint:
            return lower
        return (
            lower
            + value_at_rank(index, floor_div(F.col("n") * numerator, denominator) + 1)
        ) / 2

    quantiles = {
        name: compute_quantile(index, q)
        for index, (name, q) in enumerate(levels.items())
    }
    return ranked.groupBy(*keys, "n").agg(*alias_columns(**quantiles))
