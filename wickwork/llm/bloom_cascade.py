"""Exact set membership over a known universe, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the included keys, the second holds its false positives among the excluded keys, the third
holds the second's among the included keys, and so on until a filter has no false positives. A key is included if
it passes an odd number of consecutive filters. Keys are 128-bit hashes in two columns, ``high`` and ``low``.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import splitmix64
from wickwork.llm.tables import Materializer

# A filter's bit array in 64-bit blocks, and one seed per hash function.
CascadeLevel = tuple[np.ndarray, range]

# Later filters are tiny, so a low false positive rate costs little and saves many passes.
_LATER_LEVEL_BITS = 6
_MIN_BLOCKS = 16


def estimate_cascade_bytes(num_included: int, num_excluded: int) -> int:
    """Return a slight overestimate of the cascade's size in bytes for the given key counts."""
    return 8 * _blocks(
        num_included,
        _first_level_bits(num_included, num_excluded) + _LATER_LEVEL_BITS + 1,
    )


def build_cascade(
    included: DataFrame, excluded: DataFrame, materialize: Materializer
) -> list[CascadeLevel]:
    """Build a cascade that separates two disjoint key sets. Executors set the bits; only bits are collected."""
    positives = included
    negatives = excluded
    levels = []
    while count := positives.count():
        first_seed = levels[-1][1].stop if levels else 0
        seeds = range(
            first_seed,
            first_seed
            + (
                _LATER_LEVEL_BITS
                if levels
                else _first_level_bits(count, negatives.count())
            ),
        )
        blocks = np.zeros(_blocks(count, len(seeds)), np.int64)
        bit_masks = positives.mapInArrow(
            partial(_compute_bit_masks, len(blocks), seeds), "block long, bits long"
        )
        merged = (
            bit_masks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy()
        levels.append((blocks, seeds))
        level = positives.sparkSession.sparkContext.broadcast(levels[-1])
        positives, negatives = (
            materialize(
                negatives.mapInArrow(
                    partial(_apply_bloom_filter, level), negatives.schema
                )
            ),
            positives,
        )
        level.unpersist()
    return levels


def cascade_contains(
    levels: list[CascadeLevel], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Test each key for membership. The result is exact for every key the cascade was built from."""
    levels_passed = np.zeros(len(high), np.int64)
    candidates = np.arange(len(high))
    for level in levels:
        candidates = candidates[_probe_filter(level, high[candidates], low[candidates])]
        levels_passed[candidates] += 1
    return levels_passed % 2 == 1


def _first_level_bits(num_included: int, num_excluded: int) -> int:
    """Return ``k`` such that an error rate of ``2**-k`` yields no more false positives than included keys."""
    return math.ceil(math.log2(max(num_excluded / max(num_included, 1), 2)))


def _blocks(num_keys: int, num_hashes: int) -> int:
    return max(math.ceil(num_keys * num_hashes / math.log(2) / 64), _MIN_BLOCKS)


def _locate_bit(
    blocks: int, seed: int, high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    position = (
        splitmix64(splitmix64(high.view(np.uint64) + seed) ^ low.view(np.uint64))
        % (64 * blocks)
    ).view(np.int64)
    return position >> 6, 1 << (position & 63)


def _probe_filter(level: CascadeLevel, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    (blocks, seeds), candidates = level, np.arange(len(high))
    for seed in seeds:
        block, mask = _locate_bit(len(blocks), seed, high[candidates], low[candidates])
        candidates = candidates[blocks[block] & mask != 0]
    return candidates


def _compute_bit_masks(
    blocks: int, seeds: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seed in seeds:
            bit_locations = _locate_bit(
                blocks, seed, batch["high"].to_numpy(), batch["low"].to_numpy()
            )
            yield pa.record_batch(list(bit_locations), ["block", "bits"])


def _apply_bloom_filter(
    level: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            _probe_filter(
                level.value, batch["high"].to_numpy(), batch["low"].to_numpy()
            )
        )
