"""NumPy and Arrow helpers for processing a batch of rows within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``slice_bytes`` bytes of text to bound task memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        mark_run_starts(counts_to_offsets(lengths)[:-1] // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_text_udf(
    func: Callable[..., dict], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``func(texts, *others)``, which must return the fields of ``schema`` in order."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(fields).to_struct_array() for fields in results]
        )

    return F.arrow_udf(process_batch, schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's occurrence count and a mask selecting one representative per distinct value."""
    order = np.argsort(values)
    is_run_start = mark_run_starts(values[order])
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(values))
    counts = np.empty(len(values), np.int64)
    is_representative = np.empty(len(values), bool)
    counts[order], is_representative[order] = (
        np.repeat(run_lengths, run_lengths),
        is_run_start,
    )
    return counts, is_representative


def count_occurrences_by_group(
    group_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`count_occurrences`, but count hashes separately within each group."""
    return count_occurrences(hashes + group_ids.view(np.uint64))


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
