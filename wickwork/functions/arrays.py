"""Expressions over array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cumulative_sum(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending to an array in a fold would be quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        next_totals = F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )
        return F.when(stride < F.size(totals), next_totals).otherwise(totals)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))"),
        values,
        scan_step,
    )
