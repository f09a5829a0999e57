"""Vectorised word tokenisation for batches of texts, using UTF-8 byte offsets."""

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wickwork.llm.arrays import (
    counts_to_offsets,
    list_sizes,
    build_list_array,
    splitmix64,
    counts_to_parent_indices,
    make_text_udf,
)

# Words are delimited by ASCII whitespace; bare words by any non-alphanumeric ASCII character.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Word spans within a text, as zero-based word indices with an exclusive ``end``.
SPANS_SCHEMA = "array<struct<start:long,end:long>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class TokenizedTexts:
    """The words of a batch of texts, flattened into one sequence. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, pattern: str = WORD_PATTERN, lower: bool = False
    ):
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self._original = b"\n".join([b"", *raw_texts, b"\n" * 8])
        self.data = self._original.lower() if lower else self._original
        self.offsets = 1 + counts_to_offsets([len(text) + 1 for text in raw_texts])

        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = counts_to_parent_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's vocabulary."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_delimiters = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded_words = words_and_delimiters.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time. Hashes are deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(self))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending.compress(remaining_bytes > 8)
        for word_idx in pending:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest)
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that does not cross a text boundary."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the given spans of the flattened sequence."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            ends, minlength=len(self) + 1
        )
        return np.cumsum(deltas)[:-1] > 0

    def covered_by(self, spans: pa.Array) -> np.ndarray:
        """Like :meth:`covered`, for a ``SPANS_SCHEMA`` column with one row per text."""
        word_offsets = np.repeat(self.bounds[:-1], list_sizes(spans))
        flat_spans = spans.flatten()
        return self.covered(
            word_offsets + flat_spans.field("start").to_numpy(),
            word_offsets + flat_spans.field("end").to_numpy(),
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal runs of words selected by ``mask``, as ``SPANS_SCHEMA``."""
        first, last = self._runs(mask)
        text_indices = self.owners[first]
        fields = {
            "start": first - self.bounds[text_indices],
            "end": last + 1 - self.bounds[text_indices],
        }
        return build_list_array(
            np.bincount(text_indices, minlength=len(self.counts)),
            pa.record_batch(fields).to_struct_array(),
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove each run of words selected by ``mask`` and one trailing space; return null for unchanged texts."""
        first, last = self._runs(mask)
        cuts_by_text: dict[int, list[int]] = {}
        for text_idx, start, end in np.column_stack(
            [self.owners[first], self.starts[first], self.ends[last]]
        ).tolist():
            cuts_by_text.setdefault(text_idx, []).extend(
                (start, end + self._original.startswith(b" ", end))
            )
        texts = [None] * len(self.counts)
        for text_idx, cut_offsets in cuts_by_text.items():
            edges = [
                self.offsets[text_idx],
                *cut_offsets,
                self.offsets[text_idx + 1] - 1,
            ]
            texts[text_idx] = b"".join(
                self._original[start:end]
                for start, end in zip(edges[0::2], edges[1::2])
            )
        return pa.array(texts, pa.binary()).view(pa.string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``width`` consecutive words."""
    ngrams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    return splitmix64(ngrams)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return make_text_udf(
        lambda texts: {"count": TokenizedTexts(texts).counts}, "count long"
    )(text)["count"]
