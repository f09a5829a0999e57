"""Credential detection by known patterns and randomness scoring, using only Spark SQL functions.

Two first-order Markov chains over characters, one for random strings and one for ordinary identifiers, give
each long token a log-likelihood ratio. This also catches keys in formats that no pattern covers.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.arrays import cumulative_sum
from wickwork.llm.tables import pack_rows, unpack_rows
from wickwork.operators.frames import evaluate_once, alias_columns
from wickwork.runtime import task_count

# Known formats: an assignment to a credential-like name, an AWS access key id, and a long hex string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8
RANDOM_SECRET_KIND = "random"

# Markov chain states. An extra state, 0, represents the start of a token and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Alphabets commonly used for generated keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in bits, of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Fit the model to the transition counts of ``(token, is_secret)`` rows, ignoring rows with nulls.

        Unless both classes have samples, every token scores 0.
        """
        labelled = samples.dropna(subset=["token", "is_secret"])
        transitions = labelled.select(
            "is_secret", F.explode(_state_transitions(F.col("token")))
        )
        counts = {
            (is_secret, transition): count
            for is_secret, transition, count in transitions.groupBy("is_secret", "col")
            .count()
            .collect()
        }
        if len({is_secret for is_secret, _ in counts}) < 2:
            return cls((0.0,) * _NUM_STATES**2)

        def compute_log_probs(is_secret: bool) -> list[float]:
            smoothed = [
                counts.get((is_secret, transition), 0) + smoothing
                for transition in range(_NUM_STATES**2)
            ]
            totals = [
                sum(smoothed[start : start + _NUM_STATES])
                for start in range(0, len(smoothed), _NUM_STATES)
            ]
            return [
                math.log2(count / totals[transition // _NUM_STATES])
                for transition, count in enumerate(smoothed)
            ]

        return cls(
            tuple(
                round(secret - ordinary, 4)
                for secret, ordinary in zip(
                    compute_log_probs(True), compute_log_probs(False)
                )
            )
        )

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits, positive if it looks random."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _state_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(log_ratios, transition),
        )


def build_training_samples(
    documents: DataFrame, sample_documents: int = 500
) -> DataFrame:
    """Generate synthetic ``(token, is_secret)`` training samples from unlabelled documents.

    Negatives are the words of at most ``sample_documents`` distinct texts, sampled by hash, both alone and
    joined in common identifier styles. Each is paired with a positive: a random string from a key alphabet.
    """
    texts = documents.select("text", F.xxhash64("text").alias("draw")).dropna()
    hash_cutoff = (
        texts.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = texts.filter(F.col("draw") <= F.lit(hash_cutoff)).distinct()
    sample = sample.repartition(task_count(documents.sparkSession), "draw")
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{2,24}(?![A-Za-z0-9])"), 0
    )

    def build_identifier(word: Column, index: Column) -> Column:
        next_word = F.coalesce(F.get("words", index + 1), word)
        styles = [
            *[word] * 3,
            F.concat(word, F.initcap(next_word)),
            F.upper(F.concat_ws("_", word, next_word)),
            *(F.concat_ws(separator, word, next_word) for separator in "_-/"),
            F.concat(word, F.pmod(F.hash(word), F.lit(30)).cast("string")),
        ]
        return F.elt(index % len(styles) + 1, *styles)

    tokenized = evaluate_once(sample, words=F.array_distinct(words))
    identifiers = tokenized.select(
        F.explode(F.transform("words", build_identifier)).alias("usual")
    )
    alphabet = F.get(
        F.lit(list(_KEY_ALPHABETS)), F.pmod(F.hash("usual"), F.lit(len(_KEY_ALPHABETS)))
    )

    def sample_char(index: Column) -> Column:
        return F.substring(
            "alphabet",
            F.pmod(F.hash(index, "usual"), F.octet_length("alphabet")) + 1,
            1,
        )

    random_token = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(16)), sample_char), ""
    )
    labelled_tokens = F.stack(
        F.lit(2), "usual", F.lit(False), "random", F.lit(True)
    ).alias("token", "is_secret")
    return (
        identifiers.withColumn("alphabet", alphabet)
        .withColumn("random", random_token)
        .select(labelled_tokens)
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel | None = None,
    min_chars: int = 16,
    min_bits: float = 20.0,
) -> DataFrame:
    """Add ``secrets`` to each document: an array of ``(kind, start, end)`` sorted by start, then pattern order.

    Offsets are zero-based code points and ``end`` is exclusive. Each of ``SECRET_PATTERNS`` yields its full
    leftmost, non-overlapping matches; assigned values need at least 8 characters. The ``random`` kind adds
    tokens of at least ``min_chars`` that contain a letter and score at least ``min_bits``. Kinds may overlap.
    If no ``model`` is given, one is trained on the documents using :func:`build_training_samples`.

    Returns one row per input row, regardless of id, and needs no shuffle once the model is trained. Null
    and empty texts have no secrets. Long texts are not truncated.
    """
    model = model or RandomnessModel.fit(build_training_samples(documents))
    patterns = {
        **SECRET_PATTERNS,
        RANDOM_SECRET_KIND: f"[A-Za-z0-9+/_-]{{{min_chars},}}",
    }
    validators = {
        "assign": lambda match: F.length(
            F.regexp_extract(match, SECRET_PATTERNS["assign"], 2)
        )
        >= MIN_ASSIGNED_CHARS,
        RANDOM_SECRET_KIND: lambda match: match.rlike("[A-Za-z]")
        & (model.score(match) >= min_bits),
    }
    text = F.coalesce("row.text", F.lit(""))

    def find_matches(kind: str) -> Column:
        is_valid = validators.get(kind, lambda _: F.lit(True))
        candidates = F.regexp_extract_all(text, F.lit(patterns[kind]), 0)
        return F.transform(
            candidates,
            lambda match: F.struct(
                *alias_columns(chars=F.length(match), passed=is_valid(match))
            ),
        )

    def locate_spans(order: int, kind: str) -> Column:
        # A match's end offset is the cumulative length of all gaps and matches up to and including it.
        lengths = F.zip_with(
            F.split(text, patterns[kind]),
            kind,
            lambda gap, match: F.length(gap) + match["chars"],
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = alias_columns(
                start=end - match["chars"],
                order=F.lit(order),
                kind=F.lit(kind),
                end=end,
            )
            return F.when(match["passed"], F.struct(*fields))

        spans = F.array_compact(F.zip_with(kind, cumulative_sum(lengths), build_span))
        return F.when(F.array_contains(F.col(kind)["passed"], True), spans).otherwise(
            F.array()
        )

    matched = evaluate_once(
        pack_rows(documents), **{kind: find_matches(kind) for kind in patterns}
    )
    sorted_spans = F.sort_array(
        F.concat(*(locate_spans(order, kind) for order, kind in enumerate(patterns)))
    )
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *alias_columns(kind=span.kind, start=span.start, end=span.end)
        ),
    )
    return unpack_rows(matched, secrets=secrets)


def _state_transitions(token: Column) -> Column:
    """Return the token's transitions, each encoded as ``prev_state * _NUM_STATES + next_state``."""

    def encode_transition(bigram: Column) -> Column:
        prev_state, next_state = (
            F.position(F.substring(bigram, pos, 1), F.lit(ALPHABET)) for pos in (1, 2)
        )
        return prev_state * _NUM_STATES + next_state

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(" "), token), F.lit("(?s)(?=(..))."), 1),
        encode_transition,
    )
