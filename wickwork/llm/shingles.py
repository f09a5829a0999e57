"""Per-document word shingle sets, ordered by document frequency.

There are about as many shingles as words, so they are shuffled in *packed* form: one row of parallel
arrays per batch and destination bucket, instead of one row per shingle.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    flat,
    build_list_array,
    splitmix64,
    slice_by_bytes,
    count_occurrences,
    count_occurrences_by_group,
)
from wickwork.llm.tables import HOT_KEYS, Materializer, bucket_count, group_by_bucket
from wickwork.llm.words import TokenizedTexts, ngram_hashes

SHINGLES_PER_BUCKET = 1_000_000

_HOT_SHINGLE_THRESHOLD = 64
_HOT_RANK = 2**30
_PACKED_SHINGLES_SCHEMA = "bucket long, key array<long>, shingle array<long>"
_ORDERED_SETS_SCHEMA = (
    "key long, size long, shared array<long>, content binary, signature binary"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, 64-bit shingle hash) pairs. A text under ``width`` words is one shingle."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.hashes()
    starts = words.windows(width)
    doc_indices = [words.owners[starts]]
    shingles = [ngram_hashes(hashes, width)[starts]]
    for n_words in range(1, width):
        doc_indices.append(np.flatnonzero(words.counts == n_words))
        short_text_hashes = hashes[
            words.bounds[doc_indices[-1], None] + np.arange(n_words)
        ].ravel()
        shingles.append(ngram_hashes(short_text_hashes, n_words)[::n_words])
    doc_indices = np.concatenate(doc_indices)
    shingles = np.concatenate(shingles)
    _, distinct = count_occurrences_by_group(doc_indices, shingles)
    return doc_indices[distinct], shingles[distinct].view(np.int64)


def prefix_length(
    size: np.ndarray, n_shared: np.ndarray, numerator: int, denominator: int
) -> np.ndarray:
    """Return how many shared shingles the prefix filter needs to detect the given overlap fraction of ``size``."""
    return n_shared + (-numerator * size) // denominator + 1


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold_percent: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, size)`` per ``(key, text)``, and the sets that could reach ``threshold_percent`` similarity.

    Each candidate set lists its ``shared`` shingles, rarest first. Shingles unique to the document would sort
    before them, and count only towards ``size``. ``signature`` is equal for sets of equal size and prefix.
    ``content`` is equal for linked sets that differ only in their unique shingles, such as documents generated
    from one template. These have the same links to all other sets, so they can be treated as duplicates.
    """
    spark = texts.sparkSession
    schema = "key array<long>, lot array<long>, size array<long>, shingle array<long>, documents array<long>"
    stats = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, width), schema)
    )
    sizes = stats.select(F.inline(F.arrays_zip("key", "lot", "size")))
    frequent_shingles = (
        stats.select(F.inline(F.arrays_zip("shingle", "documents")))
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= _HOT_SHINGLE_THRESHOLD)
        .orderBy(F.desc("documents"), "shingle")
        .limit(HOT_KEYS)
    )
    hot = spark.sparkContext.broadcast(
        frequent_shingles.toArrow()["shingle"].combine_chunks()
    )
    buckets = bucket_count(
        spark, sizes.agg(F.sum("size")).first()[0] or 0, SHINGLES_PER_BUCKET
    )

    def count_shingles(packed: pa.Table) -> pa.Table:
        return _count_shared_shingles(packed, hot.value, buckets)

    def assemble_sets(packed: pa.Table, documents: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(
            packed, documents.sort_by("key"), threshold_percent
        )

    partitioned = texts.mapInArrow(
        partial(_partition_shingles, width, hot, buckets), _PACKED_SHINGLES_SCHEMA
    )
    ranked = group_by_bucket(partitioned).applyInArrow(
        count_shingles, f"{_PACKED_SHINGLES_SCHEMA}, rank array<int>"
    )
    documents = group_by_bucket(
        sizes.withColumn("bucket", F.pmod("lot", F.lit(buckets)))
    )
    return sizes.drop("lot"), materialize(
        group_by_bucket(materialize(ranked))
        .cogroup(documents)
        .applyInArrow(assemble_sets, _ORDERED_SETS_SCHEMA)
    )


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield set sizes and counts of shingles that repeat within a batch slice, as frequent ones do."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 2 * SLICE_BYTES)
    ):
        doc_indices, shingles = shingle_sets(chunk["text"], width)
        shingles, doc_counts = np.unique(shingles, return_counts=True)
        columns = {
            "key": chunk["key"],
            "lot": _hash_int64(chunk["key"].to_numpy()),
            "size": np.bincount(doc_indices, minlength=len(chunk)),
            "shingle": shingles[doc_counts > 1],
            "documents": doc_counts[doc_counts > 1],
        }
        yield pa.record_batch(
            {
                name: build_list_array([len(values)], values)
                for name, values in columns.items()
            }
        )


def _partition_shingles(
    width: int, hot: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets. Hot shingles need no counting, so they are salted by document."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 2 * SLICE_BYTES)
    ):
        doc_indices, shingles = shingle_sets(chunk["text"], width)
        keys = chunk["key"].to_numpy()[doc_indices]
        salt = keys * pc.is_in(shingles, hot.value).to_numpy(zero_copy_only=False)
        yield _pack_by_bucket(
            _hash_int64(shingles + salt) % buckets, key=keys, shingle=shingles
        )


def _count_shared_shingles(packed: pa.Table, hot: pa.Array, buckets: int) -> pa.Table:
    """Rank shared shingles by document frequency, hot shingles last, and rebucket them by document key."""
    keys, shingles = flat(packed["key"]), flat(packed["shingle"])
    hot_indices = pc.index_in(shingles, hot).fill_null(-1).to_numpy()
    ranks = np.where(
        hot_indices < 0, count_occurrences(shingles)[0], _HOT_RANK - hot_indices
    ).astype(np.int32)
    keys, shingles, ranks = (column[ranks > 1] for column in (keys, shingles, ranks))
    return pa.table(
        _pack_by_bucket(
            _hash_int64(keys) % buckets, key=keys, shingle=shingles, rank=ranks
        )
    )


def _assemble_shingle_sets(
    packed: pa.Table, documents: pa.Table, threshold_percent: int
) -> pa.Table:
    keys = documents["key"].to_numpy()
    sizes = documents["size"].to_numpy()
    doc_indices = np.searchsorted(keys, flat(packed["key"]))
    n_shared = np.bincount(doc_indices, minlength=len(keys))
    prefix_lengths = prefix_length(sizes, n_shared, threshold_percent, 100)
    is_candidate = (prefix_lengths > 0) & (sizes > 0)
    shingle_mask = is_candidate[doc_indices]
    shingles = flat(packed["shingle"])[shingle_mask]
    shingles = shingles[
        np.lexsort(
            (shingles, flat(packed["rank"])[shingle_mask], doc_indices[shingle_mask])
        )
    ]
    keys, sizes, n_shared, prefix_lengths = (
        keys[is_candidate],
        sizes[is_candidate],
        n_shared[is_candidate],
        prefix_lengths[is_candidate],
    )

    def compute_digests(labels: np.ndarray, lengths: np.ndarray) -> pa.Array:
        segments = zip(labels, counts_to_offsets(n_shared), lengths)
        payloads = (
            label.tobytes() + shingles[start : start + length].tobytes()
            for label, start, length in segments
        )
        return pa.array(
            [blake2b(payload, digest_size=16).digest() for payload in payloads],
            pa.binary(),
        )

    # With too many unique shingles, even sets from the same template miss the threshold, so hash the key instead.
    is_collapsible = 100 * n_shared >= threshold_percent * (2 * sizes - n_shared)
    return pa.table(
        {
            "key": keys,
            "size": sizes,
            "shared": build_list_array(n_shared, shingles),
            "content": compute_digests(
                np.where(is_collapsible, sizes, keys), n_shared * is_collapsible
            ),
            "signature": compute_digests(sizes, prefix_lengths),
        }
    )


def _hash_int64(values: np.ndarray) -> np.ndarray:
    return splitmix64(values.view(np.uint64)).view(np.int64)


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    buckets, counts = np.unique(bucket_ids, return_counts=True)
    packed = {
        name: build_list_array(counts, column[order])
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": buckets, **packed})
