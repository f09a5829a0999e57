"""Quality filters with adaptive thresholds per language and source.

Signal distributions differ between languages and between sources such as forums and papers. Each signal is
therefore summarised per language and source in a mergeable quantile sketch, and a document fails if it lies
far outside its group's quartiles. Unlike a percentile cutoff, this removes nothing from a clean source.

The sketch is DDSketch (Masson, Rim and Lee, 2019): counts of values in buckets of equal relative width.
Sketches merge by adding counts, so the result does not depend on partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.arrays import count_occurrences_by_group, make_text_udf
from wickwork.llm.tables import null_safe_key, pack_rows, save, unpack_rows, workspace
from wickwork.llm.words import TokenizedTexts, ngram_hashes
from wickwork.operators.frames import evaluate_once, alias_columns, salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio of a bucket's upper bound to its lower bound. Quantiles have a relative error of at most 0.5%.
_BUCKET_RATIO = 1.01
_CORPUS = "corpus"

_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_UPPERCASE_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Lead bytes of non-ASCII characters, all of which count as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(0x80)).difference(_WHITESPACE_BYTES))
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": _UPPERCASE_BYTES + _UPPERCASE_BYTES.lower() + _UTF8_LEAD_BYTES,
    "n_capitals": _UPPERCASE_BYTES,
}
COUNT_COLUMNS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``, checked for ``low`` outliers, ``high`` outliers, or both.

    ``resolution`` is a floor on the interquartile range (IQR), which is 0 for rare features.
    """

    name: str
    count: str
    per: str
    resolution: float
    low: bool = False
    high: bool = True

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("letters", "n_letters", "word_chars", 0.06, low=True, high=False),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.14),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def judge_quality(
    documents: DataFrame,
    thresholds: DataFrame | None = None,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and quality flags to each document, fitting thresholds if none are given.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once. Also adds:

    - ``base_failed``: under 50 words, or more than half of them repeated, regardless of source;
    - ``outliers``: the names of the signals outside the thresholds for its ``lang`` and ``source``;
    - ``kept``: passes the base rule and has no outliers.

    Returns one row per input row; duplicate rows also count in the sketches. A value equal to a threshold
    passes. Null and empty texts fail the base rule, long texts are not truncated, and a null language or
    source is grouped like any other value. Only the base rule applies to groups missing from ``thresholds``.
    """
    thresholds = (
        fit_thresholds(sketch_signals(documents, signals), signals)
        if thresholds is None
        else thresholds
    )
    limits = thresholds.select(null_safe_key("lang", "source").alias("kind"), "limits")
    rows = pack_rows(documents, kind=null_safe_key("lang", "source"))
    rows = _add_quality_counts(
        salted_join(rows, limits, ["kind"], "row.doc_id", "left")
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        limit = F.col("limits")[signal.name]
        return F.when(
            (signal.value() < limit["low"]) | (signal.value() > limit["high"]),
            signal.name,
        )

    flagged = rows.withColumn(
        "outliers", F.array_compact(F.array(*map(flag_outlier, signals)))
    )
    return unpack_rows(
        flagged,
        *COUNT_COLUMNS,
        "base_failed",
        "outliers",
        kept=~F.col("base_failed") & (F.size("outliers") == 0),
    )


def sketch_signals(
    documents: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build ``(lang, source, signal, bucket, count)`` sketches of the documents that pass the base rule.

    Partial aggregation before the shuffle keeps a dominant source from causing skew. The union of two
    sketch tables is the sketch of the combined corpus.
    """

    def bucketize(signal: QualitySignal) -> Column:
        bucket = F.coalesce(
            F.rint(F.log(_BUCKET_RATIO, signal.value())), F.lit(-math.inf)
        )
        return F.struct(*alias_columns(signal=F.lit(signal.name), bucket=bucket))

    valid_documents = _add_quality_counts(pack_rows(documents)).filter(
        "not base_failed"
    )
    entries = valid_documents.select(
        "row.lang", "row.source", F.inline(F.array(*map(bucketize, signals)))
    )
    return entries.groupBy(entries.columns).count()


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spreads: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return ``(lang, source, limits)``, with each signal's limits ``spreads`` IQRs beyond its quartiles.

    A source with fewer than ``min_documents`` in a language falls back to the limits of that language's
    merged sketches, and then to those of the whole corpus.
    """

    def compute_limits(signal: QualitySignal) -> Column:
        bucket_value = F.when(
            F.col("signal") == signal.name, F.pow(_BUCKET_RATIO, "bucket")
        )
        q1, q3 = (
            F.min(F.when(F.col("through") >= quantile * F.col("total"), bucket_value))
            for quantile in (0.25, 0.75)
        )
        margin = spreads * F.greatest(q3 - q1, F.lit(signal.resolution))
        low = F.when(F.lit(signal.low), q1 - margin)
        high = F.when(F.lit(signal.high), q3 + margin)
        return F.struct(*alias_columns(low=low, high=high)).alias(signal.name)

    scopes = F.array(
        null_safe_key("lang", "source"), null_safe_key("lang"), F.lit(_CORPUS)
    )
    window = Window.partitionBy("scope", "signal")
    rank_columns = {
        "through": F.sum("count").over(window.orderBy("bucket")),
        "total": F.sum("count").over(window),
    }
    with workspace(sketches.sparkSession) as materialize:
        scoped = materialize(sketches).select(
            "*", F.posexplode(scopes).alias("level", "scope")
        )
        scope_limits = materialize(
            scoped.groupBy("scope", "signal", "bucket")
            .agg(F.sum("count").alias("count"))
            .withColumns(rank_columns)
            .filter((F.col("total") >= min_documents) | (F.col("scope") == _CORPUS))
            .groupBy("scope")
            .agg(F.struct(*map(compute_limits, signals)).alias("limits"))
        )
        group_scopes = scoped.select("lang", "source", "level", "scope").distinct()
        candidate_limits = salted_join(group_scopes, scope_limits, ["scope"], "source")
        return save(
            candidate_limits.groupBy("lang", "source").agg(
                F.min_by("limits", "level").alias("limits")
            )
        )


def _add_quality_counts(packed: DataFrame) -> DataFrame:
    counts_udf = make_text_udf(
        _compute_quality_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    with_counts = evaluate_once(packed, counts=counts_udf("row.text")).select(
        *packed.columns, "counts.*"
    )
    return with_counts.withColumn("base_failed", base_failed)


def _compute_quality_counts(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    counts = {"n_words": words.counts}
    for name, byte_class in _COUNTED_BYTES.items():
        flags = np.frombuffer(
            words.data.translate(bytes(byte in byte_class for byte in range(256))),
            np.uint8,
        )
        counts[name] = np.add.reduceat(flags, words.offsets[:-1], dtype=np.int64)

    encoded_texts = (
        words.data[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    )
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in encoded_texts
    ]
    counts["n_lines"] = np.array([len(lines) for lines in lines_per_doc])
    counts["n_dup_lines"] = counts["n_lines"] - [
        len(set(lines)) for lines in lines_per_doc
    ]

    starts = words.windows(3)
    repeat_starts = starts[
        count_occurrences_by_group(
            words.owners[starts], ngram_hashes(words.hashes(), 3)[starts]
        )[0]
        > 1
    ]
    return counts | {
        "n_repeat_words": words.totals(words.covered(repeat_starts, repeat_starts + 3))
    }
