"""A compressed full-text index over the words of one shard (Ferragina and Manzini, 2000).

All operations are vectorized, so thousands of searches run in a single batch.
"""

import numpy as np

from wickwork.llm.arrays import (
    counts_to_offsets,
    mark_run_starts,
    counts_to_parent_indices,
    concat_ranges,
)

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.size, self.zeros = len(bits), len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        return self._before[block] + np.bitwise_count(
            self._blocks[block] & _LOW_BIT_MASKS[positions & 63]
        )

    def sorted_place(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the indices that ``bits`` placed at ``positions`` would have after a stable sort of the vector."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A sequence stored within one bit per symbol of its entropy. Symbols must be numbered by ascending frequency.

    Frequent symbols have short paths. Each level is one bit vector, with left children first and
    leaves last (Claude, Navarro and Ordóñez, 2015). A traversal therefore ends at the symbol's index in the
    sorted sequence, which is its rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self._depths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.uint8
        )
        self._paths = np.zeros(len(counts), np.uint32)
        nodes = np.zeros(1, np.uint32)
        num_unassigned = len(counts)
        sizes = []
        for level in range(self._depths[0]):
            num_deeper = np.count_nonzero(self._depths > level + 1)
            children = np.concatenate([nodes, nodes | (1 << level)])
            nodes, self._paths[num_deeper:num_unassigned] = np.split(
                children, [len(children) - num_unassigned + num_deeper]
            )
            num_unassigned = num_deeper
            sizes.append(counts[:num_deeper].sum())

        self.levels: list[BitVector] = []
        paths = self._paths[symbols]
        for level, size in enumerate(sizes):
            is_right = (paths & (1 << level)) != 0
            self.levels.append(BitVector(is_right))
            paths = np.concatenate(
                [paths.compress(~is_right), paths.compress(is_right)]
            )[:size]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the stored symbols smaller than ``symbols[i]``, or equal to it and before ``positions[..., i]``."""
        order = np.argsort(self._depths[symbols], kind="stable")
        depths = self._depths[symbols[order]]
        paths = self._paths[symbols[order]]
        indices = positions.take(order, -1)
        for level, bits in enumerate(self.levels[: depths.max(initial=0)]):
            num_done = np.count_nonzero(depths <= level)
            indices[..., num_done:] = bits.sorted_place(
                indices[..., num_done:], (paths[num_done:] & (1 << level)) != 0
            )
        ranks = np.empty_like(indices)
        ranks[..., order] = indices
        return ranks

    def rank_of_stored(self, positions: np.ndarray) -> np.ndarray:
        """Return :meth:`rank` for the symbols stored at ``positions``."""
        indices = positions.copy()
        for bits in self.levels:
            active = np.flatnonzero(indices < bits.size)
            indices[active] = bits.sorted_place(indices[active], bits[indices[active]])
        return indices


class FMIndex:
    """An FM-index built from the concatenated word ids of several texts, dense from 0, and the text lengths.

    Stores the Burrows-Wheeler transform in a wavelet tree and samples every ``sample_rate``-th suffix
    position. A search state is the suffix array interval of the current match. In a
    query, a negative id represents an out-of-vocabulary word. Matches never cross text boundaries.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, sample_rate: int = 16):
        separator = words.max(initial=-1) + 1
        self._text_starts = counts_to_offsets(lengths + 1)
        text = np.full(self._text_starts[-1] + 2, separator)
        text[np.arange(len(words)) + counts_to_parent_indices(lengths)], text[-1] = (
            words,
            separator + 1,
        )

        counts = np.bincount(text)
        frequency_order = np.argsort(counts, kind="stable")
        self._symbols = np.empty(len(counts), np.int32)
        self._symbols[frequency_order] = np.arange(len(counts))
        text = self._symbols[text]

        suffixes = build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffixes - 1], counts[frequency_order])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._add_tables(text, suffixes, self._symbols[separator])

    def _add_tables(
        self, text: np.ndarray, suffixes: np.ndarray, separator: int
    ) -> None:
        """Hook for subclasses to build extra tables from the text and suffix array before they are discarded."""

    def find(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the interval ``[:, i]`` of each phrase ``words[starts[i]:][:lengths[i]]`` by backward search."""
        intervals = self._everything(len(starts))
        remaining = lengths.copy()
        active = np.arange(len(starts))
        while len(active):
            remaining[active] -= 1
            low, high = intervals[:, active] = self._prepend(
                words[starts[active] + remaining[active]], intervals[:, active]
            )
            active = active[(low < high) & (remaining[active] > 0)]
        return intervals

    def locate(self, intervals: np.ndarray) -> np.ndarray:
        """Return the start offset in the indexed sequence of each suffix in ``intervals``, grouped by interval."""
        rows = concat_ranges(intervals[0], intervals[1] - intervals[0])
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.rank_of_stored(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return positions + 1 - np.searchsorted(self._text_starts, positions, "right")

    def _everything(self, num_queries: int) -> np.ndarray:
        return np.repeat([[0], [self.size]], num_queries, axis=1)

    def _prepend(self, words: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        return self.transform.rank(self._symbols[words], intervals) * (words >= 0)


class MatchingIndex(FMIndex):
    """An FM-index that can also shorten a match from the right (Ohlebusch, Gog and Kügel, 2010)."""

    def _add_tables(
        self, text: np.ndarray, suffixes: np.ndarray, separator: int
    ) -> None:
        self._common = _build_lcp_array(text, suffixes, separator)
        next_smaller = self.size - _previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._common), next_smaller])

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed phrase starting at each word of the query texts.

        For text ``t``, only phrases that occur at least ``min_counts[t]`` times are considered.
        """
        statistics = np.zeros(len(words), np.int64)
        offsets = counts_to_offsets(lengths)
        active = lengths > 0
        starts = offsets[:-1][active]
        positions = offsets[1:][active] - 1
        min_counts = min_counts[active]
        intervals = self._everything(len(positions))
        match_lengths = np.zeros(len(positions), np.int64)
        while len(positions):
            extended = self._prepend(words[positions], intervals)
            failed = np.flatnonzero(extended[1] - extended[0] < min_counts)
            low, high = intervals[:, failed]
            boundary = np.where(self._common[low] >= self._common[high], low, high)
            to_retry = failed[match_lengths[failed] > 0]
            intervals = extended
            match_lengths = match_lengths + 1
            intervals[:, failed], match_lengths[failed] = (
                self._enclosing[:, boundary],
                self._common[boundary],
            )
            statistics[positions] = match_lengths
            positions -= 1
            positions[to_retry] += 1
            active = np.flatnonzero(positions >= starts)
            starts = starts[active]
            positions = positions[active]
            min_counts = min_counts[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, 1)
        return statistics


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique symbol."""
    suffix_array = np.empty(len(text), np.int64)
    slots = np.arange(len(text))
    suffixes = np.arange(len(text))
    rank, prefix_length = text.astype(np.int32), 1
    while len(slots):
        keys = rank[suffixes].astype(np.int64) << 32 | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[key_order]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        prefix_length = 2 * prefix_length
    return suffix_array


def _build_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, separator: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, plus a trailing 0.

    If two adjacent suffixes are preceded by the same word, their match ends at the same position as that of
    the pair starting one word earlier, so only the remaining pairs are compared.
    """
    bwt = text[suffixes - 1]
    rows = np.flatnonzero((bwt[1:] != bwt[:-1]) | (bwt[1:] == separator)) + 1
    ends = np.arange(len(text))
    current = suffixes[rows]
    previous = suffixes[rows - 1]
    prefix_length = 0
    while len(current):
        word = text[current + prefix_length]
        matching = np.flatnonzero(
            (word == text[previous + prefix_length]) & (word != separator)
        )
        current = current[matching]
        previous = previous[matching]
        prefix_length = prefix_length + 1
        ends[current] += 1
    return np.append(np.maximum.accumulate(ends)[suffixes] - suffixes, 0).astype(
        np.min_scalar_type(prefix_length)
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none. The first value must be 0."""
    previous = np.zeros(len(values), np.int32)
    active = np.flatnonzero(values)
    previous[active] = active - 1
    while len(active):
        active = active.compress(values[previous[active]] >= values[active])
        previous[active] = previous[previous[active]]
    return previous
