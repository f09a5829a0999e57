"""Set similarity join with grouped prefix filtering within one block of shingle sets, using bitsets.

Each row has a ``group``, a ``size``, its ``shared`` shingles ordered rarest first, and the current ``root`` of
its connected component. Both functions return at most one row per merged component, never pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wickwork.llm.arrays import (
    counts_to_offsets,
    mark_run_starts,
    flat,
    list_sizes,
    counts_to_parent_indices,
    concat_ranges,
)
from wickwork.llm.shingles import prefix_length


def connect_block(members: pa.Table, percent: int) -> pa.Table:
    """Return ``(key, root)`` for each root merged into a smaller one. Already connected members are not compared."""
    block = _Block(members, percent)
    for group, candidate_groups in block.group_pairs():
        for member, candidates in block.expanded(group, candidate_groups):
            block.link(
                member, candidates[block.roots[candidates] != block.roots[member]]
            )
    root_mapping = pa.table({"key": block.members["root"], "root": block.roots})
    return (
        root_mapping.filter(root_mapping["key"].to_numpy() != block.roots)
        .group_by(["key", "root"])
        .aggregate([])
    )


def count_block(members: pa.Table, percent: int) -> pa.Table:
    """Return ``(key, root, links)``, where ``links`` sums the ``copies`` of similar members with a different input root.

    A pair can appear in several blocks, so it is counted only in the block for its first common shingle. That
    shingle's prefix position must be in this block's ``places``, and the pair must have a member on each ``side``.
    """
    block = _Block(members, percent)
    sides, copies, cliques = (
        block.members[name].to_numpy() for name in ("side", "copies", "root")
    )
    is_self_join = len(set(members["block"][0].as_py())) == 1
    link_counts = np.zeros(len(members), np.int64)
    for group, candidate_groups in block.group_pairs():
        prefix_positions = block.members["places"][
            block.bounds[group]
        ].values.to_numpy()
        for member, candidates in block.expanded(
            group,
            candidate_groups[
                np.isin(block.first_common(group, candidate_groups), prefix_positions)
            ],
        ):
            should_count = (cliques[candidates] != cliques[member]) & (
                is_self_join | (sides[candidates] != sides[member])
            )
            matches = block.link(member, candidates[should_count])
            link_counts[member] += copies[matches].sum()
            link_counts[matches] += copies[member]
    return pa.table(
        {"key": block.members["key"], "root": block.roots, "links": link_counts}
    ).filter(link_counts > 0)


class _Block:
    """A block's members sorted by size and group. Group ``g`` spans rows ``bounds[g]`` to ``bounds[g + 1]``."""

    def __init__(self, members: pa.Table, percent: int):
        self.members = members = members.sort_by(
            [("size", "ascending"), ("group", "ascending")]
        )
        self.roots = members["root"].to_numpy().copy()
        self._sizes = members["size"].to_numpy()
        self._percent = percent
        counts = list_sizes(members["shared"])
        shingles = flat(members["shared"])
        _, shingle_ids, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_repeated, columns = (
            frequencies[shingle_ids] > 1,
            np.cumsum(frequencies > 1)[shingle_ids],
        )
        self._sets = _build_bit_matrix(
            len(members),
            counts_to_parent_indices(counts)[is_repeated],
            columns[is_repeated],
            columns.max(),
        )

        group_starts = np.flatnonzero(mark_run_starts(members["group"].to_numpy()))
        self.bounds, sizes = (
            np.append(group_starts, len(members)),
            self._sizes[group_starts],
        )
        lengths = prefix_length(sizes, counts[group_starts], percent, 100)
        prefixes = shingles[
            concat_ranges(counts_to_offsets(counts)[group_starts], lengths)
        ]
        groups = counts_to_parent_indices(lengths)
        columns = np.unique(prefixes, return_inverse=True)[1]
        # For the smaller set of a pair, the common shingle must fall within the shorter indexing prefix.
        is_indexed = (
            concat_ranges(0 * lengths, lengths)
            < prefix_length(sizes, counts[group_starts], 2 * percent, 100 + percent)[
                groups
            ]
        )
        self._columns = [
            columns[start:end] for start, end in pairwise(counts_to_offsets(lengths))
        ]
        self._prefixes = _build_bit_matrix(
            len(group_starts), groups, columns, columns.max()
        )
        self._indexed = _build_bit_matrix(
            len(group_starts), groups[is_indexed], columns[is_indexed], columns.max()
        )
        self._too_large = np.searchsorted(sizes, sizes * 100 // percent, "right")

    def group_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each group with the candidate groups (itself or later) that pass the size and prefix filters."""
        for group, stop in enumerate(self._too_large):
            yield group, group + np.flatnonzero(
                (self._prefixes[group:stop] & self._indexed[group]).any(axis=1)
            )

    def first_common(self, group: int, candidate_groups: np.ndarray) -> np.ndarray:
        """Return the position in the group's prefix of the first shingle shared with each candidate's prefix."""
        words, bits = np.divmod(self._columns[group], 64)
        return (
            (self._prefixes[candidate_groups][:, words] >> bits.view(np.uint64)) & 1
        ).argmax(axis=1)

    def expanded(
        self, group: int, candidate_groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member of the group with the members of the candidate groups that sort after it."""
        if len(candidate_groups):
            candidates = concat_ranges(
                self.bounds[candidate_groups],
                self.bounds[candidate_groups + 1] - self.bounds[candidate_groups],
            )
            for member in range(self.bounds[group], self.bounds[group + 1]):
                yield member, candidates[candidates > member]

    def link(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that meet the Jaccard threshold with ``member``, and merge their components."""
        overlaps = np.bitwise_count(self._sets[candidates] & self._sets[member]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlaps
            >= self._percent
            * (self._sizes[member] + self._sizes[candidates] - overlaps)
        ]
        if (self.roots[matches] != self.roots[member]).any():
            roots_to_merge = np.append(self.roots[matches], self.roots[member])
            self.roots[np.isin(self.roots, roots_to_merge)] = roots_to_merge.min()
        return matches


def _build_bit_matrix(
    num_rows: int, rows: np.ndarray, columns: np.ndarray, max_column: int
) -> np.ndarray:
    """Build a packed bit matrix with the given cells set. The cells must not contain duplicates."""
    matrix, (words, bits) = np.zeros(
        (num_rows, max_column // 64 + 1), np.uint64
    ), np.divmod(columns, 64)
    np.add.at(
        matrix.reshape(-1), rows * matrix.shape[1] + words, 1 << bits.view(np.uint64)
    )
    return matrix
