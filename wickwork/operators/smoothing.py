"""Parallel exponential smoothing over full histories, without Python UDFs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.series import BLOCK_COLUMN, SeriesSpec, cumulative_window

# Base-10 exponents: the maximum weight within a chunk, and where a double underflows to zero.
_MAX_WEIGHT_EXPONENT = 70
_UNDERFLOW_EXPONENT = 324


def decayed_sums(
    rows: DataFrame, series: SeriesSpec, **terms: tuple[float, Column]
) -> DataFrame:
    """For each ``name=(decay, value)`` add ``y = decay * previous y + value``, starting from 0.

    The recurrence is linear, so it needs no row-by-row loop. Blocks are split into chunks (``_lane``)
    short enough for the weights ``decay ** -step`` to stay finite. Within a chunk, ``y`` is a weighted
    running sum. The carry from earlier chunks is computed from one sum per chunk. Only chunks whose
    weight has underflowed to zero are omitted.
    """
    decays = {name: decay for name, (decay, _) in terms.items()}
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError("every decay must lie strictly between 0 and 1")
    chunk_size = max(1, int(_MAX_WEIGHT_EXPONENT / -math.log10(min(decays.values()))))
    lookback = chunk_size + math.ceil(
        _UNDERFLOW_EXPONENT / -math.log10(max(decays.values()))
    )

    chunk_key = [*series.keys, BLOCK_COLUMN, "_lane"]
    index, step = F.col("_index"), F.col("_step")
    weighted = (
        series.split(rows)
        .withColumn("_index", F.row_number().over(series.within_block) - 1)
        .withColumns(
            {"_lane": F.floor(index / chunk_size), "_step": index % chunk_size}
        )
        .withColumns(
            {
                name: value * F.pow(decay, -step)
                for name, (decay, value) in terms.items()
            }
        )
    )

    lookback_window = (
        Window.partitionBy(*series.keys).orderBy("_start").rangeBetween(-lookback, -1)
    )
    chunk_sums = [
        (F.sum(name) * F.pow(decay, F.max(step))).alias(name)
        for name, decay in decays.items()
    ]
    carries = (
        weighted.groupBy(*chunk_key)
        .agg(F.count("*").alias("_length"), *chunk_sums)
        .withColumn(
            "_end",
            F.sum("_length").over(
                cumulative_window(series.across_blocks.orderBy(BLOCK_COLUMN, "_lane"))
            ),
        )
        .withColumn("_start", F.col("_end") - F.col("_length") + 1)
        .withColumn(
            "_earlier", F.collect_list(F.struct("_end", *decays)).over(lookback_window)
        )
        .select(
            *chunk_key,
            F.struct(*map(_decayed_carry, decays, decays.values())).alias("_carry")
        )
    )

    # Join on the block key only, to preserve the existing partitioning.
    carries_by_block = carries.groupBy(*series.keys, BLOCK_COLUMN).agg(
        F.map_from_entries(F.collect_list(F.struct("_lane", "_carry"))).alias(
            "_carries"
        )
    )
    chunk_window = cumulative_window(Window.partitionBy(*chunk_key).orderBy(step))
    results = {
        name: F.pow(decay, step)
        * (F.col("_carry")[name] + F.sum(name).over(chunk_window))
        for name, decay in decays.items()
    }
    return (
        weighted.join(carries_by_block, [*series.keys, BLOCK_COLUMN], "left")
        .withColumn("_carry", F.col("_carries")[F.col("_lane")])
        .withColumns(results)
        .select(*dict.fromkeys([*rows.columns, *terms]))
    )


def _decayed_carry(name: str, decay: float) -> Column:
    """Return the total of the earlier chunks' sums, decayed to the first row of the current chunk."""
    return F.aggregate(
        "_earlier",
        F.lit(0.0),
        lambda acc, chunk: acc
        + chunk[name] * F.pow(decay, F.col("_start") - chunk["_end"]),
    ).alias(name)
