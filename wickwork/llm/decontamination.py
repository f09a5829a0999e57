"""Detect benchmark contamination in training documents, using an FM-index of each training shard."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    build_list_array,
    counts_to_parent_indices,
    make_text_udf,
)
from wickwork.llm.fm_index import FMIndex
from wickwork.llm.tables import (
    with_surrogate_key,
    pack_rows,
    save,
    unpack_rows,
    join_document_results,
    workspace,
)
from wickwork.llm.words import BARE_WORD_PATTERN, SPANS_SCHEMA, TokenizedTexts
from wickwork.operators.frames import evaluate_once, alias_columns, union_all

SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

_SEARCH_RESULT_SCHEMA = f"n_words long, n_hit long, spans {SPANS_SCHEMA}, items array<string>, clean_text string"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the passages it shares with the ``(item_id, text)`` rows of ``benchmark``.

    Matching ignores case and ASCII punctuation. A test phrase is any ``window`` consecutive
    words of an item, or the whole item if it is shorter. Added columns:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching phrase;
    - ``spans``, the merged spans of matched words, and ``clean_text``, the text with them removed;
    - ``items``, the sorted ids of the matched items, as strings;
    - ``contaminated``, whether there are matches and they cover at least ``min_percent`` of the words.

    Each task indexes its own partition, ``shard_bytes`` at a time. The benchmark is broadcast
    in blocks of at most ``block_bytes``. Each additional block costs another scan of the corpus, which
    materializes only its matches; these are joined back to the documents once, on ``doc_id``.

    Returns one row per input row, regardless of id. Null and empty texts have no words and are left
    unchanged. A text larger than a shard is indexed whole. Items with the same id count as one, a null id is
    reported as an empty string, and items without words never match.
    """
    if window < 1:
        raise ValueError("the window needs at least one word")
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    *earlier_blocks, last_block = _blocks(items.dropna().distinct(), block_bytes)
    rows = pack_rows(
        documents,
        spans=F.lit(None).cast(SPANS_SCHEMA),
        items=F.lit(None).cast("array<string>"),
    )
    if earlier_blocks:
        rows = with_surrogate_key(documents)
        rows = join_document_results(
            rows, _find_matches(rows, earlier_blocks, window, shard_bytes)
        )
    search_result = _search_phrases(
        _broadcast_phrases(last_block, window), F.col("spans"), shard_bytes
    )
    n_words = F.col("found.n_words")
    n_hit = F.col("found.n_hit")
    return unpack_rows(
        evaluate_once(rows, found=search_result),
        n_words=n_words,
        n_hit=n_hit,
        spans=F.col("found.spans"),
        clean_text=F.coalesce("found.clean_text", "row.text"),
        items=F.array_sort(
            F.array_union(F.coalesce("items", F.array()), "found.items")
        ),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    )


def _find_matches(
    rows: DataFrame, blocks: Sequence[DataFrame], window: int, shard_bytes: int
) -> DataFrame:
    """Return ``(key, spans, items)`` for the keyed documents that match any block. Spans may overlap."""
    with workspace(rows.sparkSession) as materialize:

        def find_block_matches(block: DataFrame) -> DataFrame:
            phrases = _broadcast_phrases(block, window)
            search_results = evaluate_once(
                rows,
                found=_search_phrases(
                    phrases, F.array().cast(SPANS_SCHEMA), shard_bytes
                ),
            )
            matches = materialize(
                search_results.where("found.n_hit > 0").select(
                    "key", "found.spans", "found.items"
                )
            )
            phrases.unpersist()
            return matches

        aggregations = (
            F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "items")
        )
        return save(
            union_all(map(find_block_matches, blocks)).groupBy("key").agg(*aggregations)
        )


def _search_phrases(
    phrases: Broadcast, earlier_spans: Column, shard_bytes: int
) -> Column:
    return make_text_udf(
        partial(_search_shard, phrases), _SEARCH_RESULT_SCHEMA, shard_bytes
    )("row.text", earlier_spans)


def _blocks(items: DataFrame, max_bytes: int, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively split distinct items by hash until each block's measured size fits ``max_bytes`` or it has one item."""
    total_bytes = F.sum(F.octet_length("item_id") + F.octet_length("text"))
    stats = items.agg(*alias_columns(items=F.count("*"), size=total_bytes)).first()
    if stats["items"] <= 1 or stats["size"] <= max_bytes:
        yield items
        return
    split_condition = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for half in (items.where(split_condition), items.where(~split_condition)):
        yield from _blocks(half, max_bytes, depth + 1)


def _broadcast_phrases(block: DataFrame, window: int) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        _extract_phrases(block.toArrow(), window)
    )


def _extract_phrases(items: pa.Table, window: int) -> dict:
    words = TokenizedTexts(
        items["text"].combine_chunks(), BARE_WORD_PATTERN, lower=True
    )
    short_item_starts = words.bounds[:-1][(words.counts > 0) & (words.counts < window)]
    starts = np.concatenate([words.windows(window), short_item_starts])
    word_ids, vocabulary = words.encoded()
    item_indices = words.owners[starts]
    return {
        "words": word_ids,
        "vocabulary": vocabulary,
        "starts": starts,
        "lengths": np.minimum(words.counts[item_indices], window),
        "owners": item_indices,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(
    broadcast: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> dict:
    phrases = broadcast.value
    words = TokenizedTexts(texts, BARE_WORD_PATTERN, lower=True)
    word_ids, vocabulary = words.encoded()
    index = FMIndex(word_ids, words.counts)
    word_id_map = (
        pc.index_in(phrases["vocabulary"], vocabulary).fill_null(-1).to_numpy()
    )
    low, high = index.find(
        word_id_map[phrases["words"]], phrases["starts"], phrases["lengths"]
    )

    # Deduplicate matches so that a phrase shared by several items is located only once.
    has_match = low < high
    matches = np.stack([low, high, phrases["lengths"]])[:, has_match]
    matches, phrase_to_match = np.unique(matches, axis=1, return_inverse=True)
    starts = index.locate(matches[:2])
    match_indices = counts_to_parent_indices(matches[1] - matches[0])
    hit_mask = words.covered(
        starts, starts + matches[2][match_indices]
    ) | words.covered_by(earlier_spans)

    text_matches = pd.DataFrame(
        {"text": words.owners[starts], "match": match_indices}
    ).drop_duplicates()
    item_matches = pd.DataFrame(
        {"item": phrases["owners"][has_match], "match": phrase_to_match.ravel()}
    )
    pairs = (
        text_matches.merge(item_matches.drop_duplicates())
        .drop_duplicates(["text", "item"])
        .sort_values("text")
    )
    item_ids = phrases["item_ids"].take(pairs["item"].to_numpy())
    return {
        "n_words": words.counts,
        "n_hit": words.totals(hit_mask),
        "spans": words.spans(hit_mask),
        "items": build_list_array(
            np.bincount(pairs["text"], minlength=len(texts)), item_ids
        ),
        "clean_text": words.without(hit_mask),
    }
