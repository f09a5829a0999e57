"""Exact substring deduplication of long passages, using matching statistics over FM-indexes.

Querying every shard with every document would be a cross join, so shards are partitioned by content. Each
word window is keyed by its *anchor* (minimizer), the smallest hash among its shorter n-grams, so identical
windows land in the same shard. A document is split into overlapping *pieces*, one per run of windows with
the same anchor, and each piece is routed to the only shard that can contain its matches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import mark_run_starts, slice_by_bytes, make_text_udf
from wickwork.llm.fm_index import MatchingIndex
from wickwork.llm.tables import (
    Materializer,
    bucket_count,
    group_by_bucket,
    skew_join,
    with_surrogate_key,
    save,
    unpack_rows,
    join_document_results,
    workspace,
)
from wickwork.llm.words import SPANS_SCHEMA, WORD_PATTERN, TokenizedTexts, ngram_hashes
from wickwork.operators.frames import evaluate_once, alias_columns

WORDS_PER_SHARD = 500_000
HOT_ANCHOR_THRESHOLD = 10_000


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    shard_words: int = WORDS_PER_SHARD,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur more than once in the corpus.

    All occurrences are removed, including the first and repeats within one document. Words are split on
    ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, the removed word ``spans``,
    and ``clean_text``, which preserves the remaining whitespace.

    ``shard_words`` sets the target index size. To avoid skew, anchors with more than ``crowded_anchor``
    pieces have their windows distributed across all shards by window hash. Neither changes the result.

    Returns one row per input row. Rows are separate documents even if their ids are null or equal, so
    duplicate rows match each other. Null and empty texts have no words and are returned unchanged. Long
    texts just produce more pieces.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    rows = with_surrogate_key(documents)
    with workspace(documents.sparkSession) as materialize:
        pieces = materialize(
            _pieces(
                rows.select("key", "row.text"), min_words, crowded_anchor, materialize
            )
        )
        duplicate_spans = save(
            _find_duplicate_spans(pieces, min_words, shard_words, materialize)
        )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"n_words long, n_removed long, spans {SPANS_SCHEMA}, clean_text string",
    )
    cleaned = evaluate_once(
        join_document_results(rows, duplicate_spans),
        cut=remove_spans_udf("row.text", "spans"),
    )
    clean_text = F.coalesce("cut.clean_text", "row.text")
    return unpack_rows(
        cleaned.select("row", "cut", "cut.*"),
        "n_words",
        "n_removed",
        "spans",
        clean_text=clean_text,
    )


def _pieces(
    texts: DataFrame, width: int, crowded_anchor: int, materialize: Materializer
) -> DataFrame:
    """Return ``(key, first, size, route, digest, piece)`` for pieces whose anchor occurs more than once."""
    schema = "key long, anchor long, first int, windows int, uses int"
    runs = materialize(texts.mapInArrow(partial(_anchor_runs, width), schema))
    repeated_anchors = materialize(
        runs.groupBy("anchor").agg(F.sum("uses").alias("total")).filter("total > 1")
    )

    is_hot = F.col("total") > crowded_anchor
    last_start = F.col("first") + F.when(is_hot, F.col("windows") - 1).otherwise(0)
    size = F.when(is_hot, width).otherwise(F.col("windows") + width - 1)
    piece_ranges = (
        skew_join(runs, repeated_anchors, ["anchor"], "total", ["key", "first"])
        .withColumns({"route": F.when(~is_hot, F.col("anchor")), "size": size})
        .withColumn("first", F.explode(F.sequence("first", last_start)))
        .groupBy("key")
        .agg(F.collect_list(F.struct("route", "first", "size")).alias("wanted"))
    )

    def with_piece(run: Column) -> Column:
        return run.withField(
            "piece", F.concat_ws(" ", F.slice("words", run["first"] + 1, run["size"]))
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    tokenized = evaluate_once(
        join_document_results(texts, materialize(piece_ranges), "inner"), words=words
    )
    piece_hash = F.xxhash64("piece")
    pieces = tokenized.select("key", F.inline(F.transform("wanted", with_piece)))
    return pieces.withColumns(
        {
            "route": F.coalesce("route", piece_hash),
            "digest": F.xxhash64(F.lit(1), "piece"),
        }
    )


def _find_duplicate_spans(
    pieces: DataFrame, width: int, shard_words: int, materialize: Materializer
) -> DataFrame:
    """Return ``(key, spans)``. Pieces are deduplicated before matching, so hot passages do not skew shards."""
    n_shards = bucket_count(
        pieces.sparkSession, pieces.agg(F.sum("size")).first()[0] or 0, shard_words
    )

    def match_shard(shard: pa.Table) -> pa.Table:
        return _match_shard(shard, width)

    distinct_pieces = pieces.groupBy("route", "digest", "piece").agg(
        F.count("*").alias("copies")
    )
    matched = materialize(
        group_by_bucket(
            distinct_pieces.withColumn(
                "bucket", F.pmod(F.xxhash64("route"), F.lit(n_shards))
            )
        )
        .applyInArrow(
            match_shard, f"route long, digest long, copies long, spans {SPANS_SCHEMA}"
        )
        .filter(F.size("spans") > 0)
    )
    span = F.struct(
        *alias_columns(
            start=F.col("first") + F.col("start"), end=F.col("first") + F.col("end")
        )
    )
    return (
        skew_join(pieces, matched, ["route", "digest"], "copies", ["key", "first"])
        .select("key", "first", F.inline("spans"))
        .groupBy("key")
        .agg(F.collect_list(span).alias("spans"))
    )


def _anchor_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of at most ``width`` windows sharing an anchor. ``uses`` is 2 if it recurs within the run."""
    ngram_size = math.ceil(width / 3)
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        words = TokenizedTexts(chunk["text"])
        windows = words.windows(width)
        hashes = ngram_hashes(words.hashes(), ngram_size)
        anchor_positions = _sliding_argmin(hashes, width - ngram_size + 1)[windows]
        indices = np.arange(len(windows))
        is_boundary = mark_run_starts(hashes[anchor_positions]) | mark_run_starts(
            words.owners[windows]
        )
        run_starts = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_boundary)) % width == 0
        )
        run_lengths = np.diff(run_starts, append=len(windows))
        doc_indices = words.owners[windows[run_starts]]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_indices),
                "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
                "first": (windows[run_starts] - words.bounds[doc_indices]).astype(
                    np.int32
                ),
                "windows": run_lengths.astype(np.int32),
                "uses": 1
                + (
                    anchor_positions[run_starts]
                    != anchor_positions[run_starts + run_lengths - 1]
                ).astype(np.int32),
            }
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` values."""
    positions = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return positions


def _match_shard(pieces: pa.Table, width: int) -> pa.Table:
    words = TokenizedTexts(pieces["piece"].combine_chunks())
    token_ids, _ = words.encoded()
    # A piece always matches itself; that match counts only if the piece has duplicates.
    min_occurrences = np.where(pieces["copies"].to_numpy() > 1, 1, 2)
    lengths = MatchingIndex(token_ids, words.counts).matching_statistics(
        token_ids, words.counts, min_occurrences
    )
    starts = np.flatnonzero(lengths >= width)
    spans = words.spans(words.covered(starts, starts + lengths[starts]))
    return pieces.select(["route", "digest", "copies"]).append_column("spans", spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    removed = words.covered_by(spans)
    return {
        "n_words": words.counts,
        "n_removed": words.totals(removed),
        "spans": words.spans(removed),
        "clean_text": words.without(removed),
    }
