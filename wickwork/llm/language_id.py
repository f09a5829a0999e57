"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and each bit is predicted by a linear classifier on hashed byte n-grams. A
text is assigned the language whose codeword is nearest by loss-weighted decoding (Escalera, Pujol and
Radeva, 2010). This tolerates a few bit errors, and the number of classifiers grows only logarithmically
with the number of languages.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    flat,
    list_sizes,
    build_list_array,
    counts_to_parent_indices,
    make_text_udf,
)
from wickwork.llm.tables import group_by_bucket, pack_rows, unpack_rows, workspace
from wickwork.operators.frames import evaluate_once, salted_join

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_LETTER = r"\p{L}"
_FEATURE_BITS = 16
_MAX_NGRAM_SIZE = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RIDGE_PENALTY = 0.01
_SOLVER_STEPS = 40
# Map non-letter ASCII bytes to spaces, since they carry little information about the language.
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codes`` has one row of 1 and -1 values per language, and ``weights`` has one column per bit.
    ``trust`` is each bit's training accuracy per language, normalised to sum to 1 for each language.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_size: int = 2_000, seed: int = 0
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of at most ``sample_size`` distinct, untruncated texts.

        The sample is stratified equally by language, with at least one text each, and selected by text
        hash. Rows with a null language or no letters are ignored. Each bit is fitted in a separate task.
        """
        valid_rows = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
        )
        rows = valid_rows.select(
            F.col("lang").cast("string"),
            "text",
            F.xxhash64(F.lit(seed), "text").alias("draw"),
        )
        with workspace(labelled.sparkSession) as materialize:
            language_counts = materialize(
                rows.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
            )
            languages = sorted(
                row["lang"]
                for row in language_counts.limit(MAX_LANGUAGES + 1).collect()
            )
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            codes = generate_codewords(len(languages), seed)
            if not codes.size:
                return cls(
                    languages, codes, np.zeros((2**_FEATURE_BITS, 0), np.float32), codes
                )

            def fit_bit(examples: pa.Table) -> pa.Table:
                return _fit_bit_classifier(
                    examples.sort_by([("lang", "ascending"), ("draw", "ascending")]),
                    languages,
                    codes,
                )

            sample = materialize(
                _sample_by_language(
                    rows, language_counts, max(sample_size // len(languages), 1)
                )
            )
            examples_by_bit = sample.withColumn(
                "bucket", F.explode(F.sequence(F.lit(0), F.lit(codes.shape[1] - 1)))
            )
            schema = "bit int, weights array<float>, accuracy array<double>"
            classifiers = (
                group_by_bucket(examples_by_bit)
                .applyInArrow(fit_bit, schema)
                .toArrow()
                .sort_by("bit")
            )
        weights, accuracy = (
            flat(classifiers[name]).reshape(len(classifiers), -1).T.copy()
            for name in ("weights", "accuracy")
        )
        return cls(
            languages, codes, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
        )


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best separated of 50 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1.0 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(seed)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_codes = np.resize([1.0, -1.0], n_languages)[:, None].repeat(n_bits, axis=1)
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T - 2 * n_bits * np.eye(n_languages)).max(),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict each document's language from its full ``text``; no other column is used.

    Adds ``lang_pred``, a ``score`` from 0 to 1 that sums to 1 over the languages, and ``ambiguous``, which
    is true if the top two scores differ by less than ``min_lead``. Ties are broken alphabetically. A text
    that is null or has no letters gets ``und`` with score 0 and is ambiguous, as is every text if the model
    has no languages. Invalid UTF-8 bytes are treated as replacement characters.

    Returns one row per input row, regardless of id, without a shuffle. The model is broadcast: it takes
    256 KB per bit and has at most 110 bits.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.codes, model.weights, model.trust)
    )
    predict_udf = make_text_udf(
        partial(_predict_languages, broadcast_model),
        "best long, score double, lead double",
        SLICE_BYTES // 4,
    )
    can_predict = F.coalesce(F.col("row.text").rlike(_LETTER), F.lit(False)) & F.lit(
        bool(model.languages)
    )
    predictions = evaluate_once(
        pack_rows(documents),
        guess=F.when(can_predict, predict_udf(F.make_valid_utf8("row.text"))),
    )
    language = F.get(
        F.lit(model.languages).cast("array<string>"), F.col("guess.best").cast("int")
    )
    return unpack_rows(
        predictions,
        lang_pred=F.coalesce(language, F.lit(UNDETERMINED)),
        score=F.coalesce("guess.score", F.lit(0.0)),
        ambiguous=F.coalesce(F.col("guess.lead") < min_lead, F.lit(True)),
    )


def _sample_by_language(
    rows: DataFrame, language_counts: DataFrame, quota: int
) -> DataFrame:
    """Return features for the ``quota`` texts with the lowest hashes in each language.

    A loose pre-filter keeps the sort small.
    """
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= 2 * quota + 30
    candidates = (
        salted_join(rows, language_counts, ["lang"], "draw")
        .filter(is_candidate)
        .select("lang", "draw", "text")
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )

    def extract_feature_lists(texts: pa.Array) -> dict:
        counts, features, values = _extract_features(texts)
        return {
            "features": build_list_array(counts, features.astype(np.int32)),
            "values": build_list_array(counts, values),
        }

    vector = make_text_udf(
        extract_feature_lists, "features array<int>, values array<float>"
    )(F.make_valid_utf8("text"))
    return (
        ranked.filter(F.col("rank") <= quota)
        .withColumn("vector", vector)
        .select("lang", "draw", "vector.*")
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse unit vector per text: square roots of hashed 1- to 4-byte n-gram relative frequencies."""
    encoded_texts = (
        pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    )
    padding = b" " * _MAX_NGRAM_SIZE
    data = (b" " + padding.join([*encoded_texts, padding])).translate(_LETTER_BYTES)
    key_type = (
        np.uint32 if len(encoded_texts) <= 2 ** (32 - _FEATURE_BITS) else np.uint64
    )
    lengths = [len(text) + len(padding) for text in encoded_texts]
    row_prefixes = np.repeat(
        np.arange(len(encoded_texts), dtype=key_type) << _FEATURE_BITS, lengths
    )
    four_grams = np.ndarray(len(row_prefixes), "<u4", data, strides=1).copy()
    ngrams = (
        four_grams & 2 ** (8 * length) - 1 for length in range(1, _MAX_NGRAM_SIZE + 1)
    )
    keys = np.concatenate(
        [
            row_prefixes | ((ngram * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS))
            for ngram in ngrams
        ]
    )
    keys, term_counts = np.unique(keys, return_counts=True)
    row_indices = (keys >> _FEATURE_BITS).astype(np.int64)
    values = np.sqrt(
        term_counts / np.bincount(row_indices, term_counts)[row_indices],
        dtype=np.float32,
    )
    return np.bincount(row_indices), (keys % 2**_FEATURE_BITS).astype(np.int64), values


def _fit_bit_classifier(
    examples: pa.Table, languages: list[str], codes: np.ndarray
) -> pa.Table:
    """Fit one bit's ridge classifier by conjugate gradients. Return its weights and per-language accuracy."""
    language_indices = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    targets = codes[language_indices, examples["bucket"][0].as_py()]
    counts = list_sizes(examples["features"])
    features = flat(examples["features"]).astype(np.int64)
    values = flat(examples["values"])
    row_indices = counts_to_parent_indices(counts)
    row_offsets = counts_to_offsets(counts)[:-1]
    buffer = np.empty(len(values))

    def gather_and_scale(vector: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.multiply(
            vector.take(indices, out=buffer, mode="clip"), values, out=buffer
        )

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(gather_and_scale(weights, features), row_offsets)

    def multiply_transposed(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            features, gather_and_scale(errors, row_indices), 2**_FEATURE_BITS
        )

    weights, residual = np.zeros(2**_FEATURE_BITS), multiply_transposed(targets)
    direction = residual
    for _ in range(_SOLVER_STEPS):
        if (prev_squared_norm := np.sum(residual**2)) < 1e-9:
            break
        hessian_product = (
            multiply_transposed(compute_margins(direction)) + _RIDGE_PENALTY * direction
        )
        step = prev_squared_norm / np.sum(direction * hessian_product)
        weights, residual = (
            weights + step * direction,
            residual - step * hessian_product,
        )
        direction = residual + np.sum(residual**2) / prev_squared_norm * direction

    n_correct = np.bincount(
        language_indices, compute_margins(weights) * targets > 0, len(languages)
    )
    accuracy = (n_correct + 1) / (
        np.bincount(language_indices, minlength=len(languages)) + 2
    )
    return pa.table(
        {
            "bit": examples["bucket"][:1],
            "weights": [weights.astype(np.float32)],
            "accuracy": [accuracy],
        }
    )


def _predict_languages(model: Broadcast, texts: pa.Array) -> dict:
    codes, weights, decoding_weights = model.value
    counts, features, values = _extract_features(texts)
    margins = np.add.reduceat(
        weights.take(features, 0) * values[:, None], counts_to_offsets(counts)[:-1]
    )
    return nearest_codewords(margins, codes, decoding_weights)


def nearest_codewords(
    margins: np.ndarray, codes: np.ndarray, decoding_weights: np.ndarray
) -> dict:
    """Decode each row of bit margins into the ``best`` codeword, its ``score`` and its ``lead`` over the next.

    The distance to a codeword is the exponential loss of its bits, weighted by ``decoding_weights``. Scores
    decay with the fourth power of the distance, so a text with every bit correct scores about 0.99.
    """
    loss = (
        np.exp(-margins) @ (decoding_weights * (codes > 0)).T
        + np.exp(margins) @ (decoding_weights * (codes < 0)).T
    )
    raw_scores = np.maximum(loss, 1e-9) ** -4.0
    scores = np.pad(
        raw_scores / raw_scores.sum(axis=1, keepdims=True), [(0, 0), (0, 2)]
    )
    second_score, top_score = np.sort(scores)[:, -2:].T
    return {
        "best": scores.argmax(axis=1),
        "score": top_score,
        "lead": top_score - second_score,
    }
