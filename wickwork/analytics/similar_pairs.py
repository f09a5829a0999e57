"""Product similarity search using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.analytics.return_vectors import (
    TIME_BUCKET_SECONDS,
    find_comparable_products,
    group_by_time_bucket,
    normalize_returns,
)
from wickwork.operators.frames import SMALL_SALT_COUNT, alias_columns, salted_join
from wickwork.runtime import materialize, with_size_stats, task_count

_SKETCH_DIMENSIONS = 2_048
_SIGNATURE_BITS = 2_048
_PRODUCTS_PER_BUCKET = 2_048
_SEED = 20_021
_PRODUCTS_PER_MATRIX = 1_000
_COMPARISON_KEYS = ("band", "key", "lane_a", "lane_b")


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: signatures of ``bits`` bits, with ``bands`` random samples of ``band_bits`` bits each.

    A pair is a candidate if it matches on a whole band and its Hamming distance is at most ``max_distance``.
    """

    bits: int
    band_bits: int
    bands: int
    max_distance: int

    @classmethod
    def plan(cls, num_products: int, threshold: float, miss_rate: float) -> "Hashing":
        """Choose just enough bands to keep the false negative rate at ``threshold`` within ``miss_rate``.

        Bands sampled from the same signature are correlated, so the miss probability is computed per
        Hamming distance. Each band shuffles every signature, and smaller buckets need more bands, so
        ``band_bits`` only grows once buckets hold thousands of products.
        """
        bits = _SIGNATURE_BITS
        band_bits = max((num_products // _PRODUCTS_PER_BUCKET).bit_length(), 8)
        distance_pmf = _hamming_distance_pmf(bits, threshold)
        distance_pmf = distance_pmf[
            : np.searchsorted(np.cumsum(distance_pmf), 1 - miss_rate / 10) + 1
        ]
        remaining = bits - np.arange(band_bits)
        band_miss_probs = 1 - np.prod(
            np.maximum(remaining - np.arange(len(distance_pmf))[:, None], 0)
            / remaining,
            axis=1,
        )
        bands = 1
        while distance_pmf @ (1 - band_miss_probs**bands) < 1 - miss_rate:
            bands = math.ceil(1.02 * bands)
        return cls(bits, band_bits, bands, len(distance_pmf) - 1)


def _hamming_distance_pmf(bits: int, cosine: float) -> np.ndarray:
    """Return the binomial probability of each Hamming distance, averaged over the feature hashing error."""
    nodes, weights = np.polynomial.hermite_e.hermegauss(9)
    sketch_cosines = np.clip(
        cosine + nodes * (1 - cosine**2) / math.sqrt(_SKETCH_DIMENSIONS),
        -1 + 1e-12,
        1 - 1e-12,
    )
    p_diff = np.arccos(sketch_cosines)[:, None] / math.pi
    distances = np.arange(bits + 1)
    log_binom = np.cumsum(np.log(np.append(1, distances[:0:-1] / distances[1:])))
    return (
        weights
        @ np.exp(
            log_binom + distances * np.log(p_diff) + distances[::-1] * np.log1p(-p_diff)
        )
        / weights.sum()
    )


def find_similar_pairs(
    candles: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.005,
    lane_size: int = 10_000,
) -> DataFrame:
    """Find product pairs whose returns have a cosine similarity of at least ``threshold``.

    Every returned pair is verified exactly. The false negative rate is at most ``miss_rate`` at the
    threshold and much lower for more similar pairs. Signatures in a bucket are compared by matrix
    multiplication. Buckets larger than ``lane_size`` are split into sub-buckets (lanes) across tasks.
    """
    norms = materialize(find_comparable_products(candles))
    entries = normalize_returns(candles, norms)
    hashing = Hashing.plan(norms.count(), threshold, miss_rate)
    candidates = materialize(
        _find_candidate_pairs(
            materialize(_compute_signatures(entries, hashing)), hashing, lane_size
        )
    )
    return _compute_similarities(candidates, entries).where(
        F.col("similarity") >= threshold
    )


def _compute_signatures(entries: DataFrame, hashing: Hashing) -> DataFrame:
    """Compute each product's SimHash signature and band keys.

    Signed feature hashing of the timestamps gives all vectors one size while approximately preserving angles.
    """
    timestamp_hash = F.xxhash64("timestamp")
    signed_weight = F.when(timestamp_hash < 0, -F.col("weight")).otherwise(
        F.col("weight")
    )
    return (
        entries.groupBy(
            "product", F.pmod(timestamp_hash, F.lit(_SKETCH_DIMENSIONS)).alias("cell")
        )
        .agg(F.sum(signed_weight).alias("value"))
        .groupBy("product")
        .agg(F.collect_list(F.struct("cell", "value")).alias("cells"))
        .select("product", "cells.cell", "cells.value")
        .mapInPandas(
            partial(_simhash_batches, hashing),
            "product string, signature binary, keys array<bigint>",
        )
    )


def _simhash_batches(
    hashing: Hashing, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(_SEED)
    hyperplanes = rng.standard_normal(
        (_SKETCH_DIMENSIONS, hashing.bits), dtype=np.float32
    )
    bit_indices = np.array(
        [
            rng.choice(hashing.bits, hashing.band_bits, replace=False)
            for _ in range(hashing.bands)
        ]
    )
    for batch in batches:
        for offset in range(0, len(batch), _PRODUCTS_PER_MATRIX):
            chunk = batch.iloc[offset : offset + _PRODUCTS_PER_MATRIX]
            vectors = np.zeros((len(chunk), _SKETCH_DIMENSIONS), dtype=np.float32)
            for vector, indices, values in zip(vectors, chunk["cell"], chunk["value"]):
                vector[indices] = values
            bits = vectors @ hyperplanes > 0
            keys = sum(
                bits[:, bit_indices[:, bit]].astype(np.int64) << bit
                for bit in range(hashing.band_bits)
            )
            signatures = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pd.DataFrame(
                {
                    "product": chunk["product"],
                    "signature": signatures,
                    "keys": list(keys),
                }
            )


def _find_candidate_pairs(
    signatures: DataFrame, hashing: Hashing, lane_size: int
) -> DataFrame:
    """Return only the pairs that share an LSH bucket and are within the maximum Hamming distance."""
    bucket_keys = ["band", "key"]
    members = signatures.select(
        "product", "signature", F.posexplode("keys").alias(*bucket_keys)
    )
    skewed_buckets = with_size_stats(
        members.groupBy(*bucket_keys)
        .agg(F.ceil(F.count("*") / lane_size).alias("lanes"))
        .where(F.col("lanes") > 1)
    )
    return (
        salted_join(members, skewed_buckets, bucket_keys, "product", "left")
        .fillna({"lanes": 1})
        .withColumn("lane", F.pmod(F.xxhash64("product"), F.col("lanes")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .withColumns(
            {
                "lane_a": F.least("lane", "partner"),
                "lane_b": F.greatest("lane", "partner"),
            }
        )
        .select(*_COMPARISON_KEYS, "lane", "product", "signature")
        .repartition(
            task_count(signatures.sparkSession, signatures.count() * hashing.bands),
            *_COMPARISON_KEYS,
        )
        .sortWithinPartitions(*_COMPARISON_KEYS)
        .mapInPandas(partial(_compare_signatures, hashing), "a string, b string")
        .select(
            *alias_columns(product_a=F.least("a", "b"), product_b=F.greatest("a", "b"))
        )
        .distinct()
    )


def _compare_signatures(
    hashing: Hashing, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the pairs in each comparison group that are within the maximum Hamming distance.

    With bits encoded as +1 or -1, each differing bit reduces the dot product by 2.
    """
    members = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    for (_, _, lane_a, lane_b), group in groupby(
        members, attrgetter(*_COMPARISON_KEYS)
    ):
        group, same_lane = list(group), lane_a == lane_b
        left, right = (
            [member for member in group if member.lane == lane]
            for lane in (lane_a, lane_b)
        )
        for offset_a in range(0, len(left), _PRODUCTS_PER_MATRIX):
            products_a, signs_a = _unpack_signatures(left, offset_a)
            for offset_b in range(
                offset_a if same_lane else 0, len(right), _PRODUCTS_PER_MATRIX
            ):
                is_diagonal = same_lane and offset_b == offset_a
                products_b, signs_b = (
                    (products_a, signs_a)
                    if is_diagonal
                    else _unpack_signatures(right, offset_b)
                )
                is_candidate = (
                    signs_a @ signs_b.T >= hashing.bits - 2 * hashing.max_distance
                )
                idx_a, idx_b = np.nonzero(
                    np.triu(is_candidate, 1) if is_diagonal else is_candidate
                )
                if len(idx_a):
                    yield pd.DataFrame({"a": products_a[idx_a], "b": products_b[idx_b]})


def _unpack_signatures(members: list, offset: int) -> tuple[np.ndarray, np.ndarray]:
    chunk = members[offset : offset + _PRODUCTS_PER_MATRIX]
    bits = np.unpackbits(
        np.frombuffer(b"".join(member.signature for member in chunk), np.uint8)
    )
    signs = (2 * bits.view(np.int8) - 1).astype(np.float32).reshape(len(chunk), -1)
    return np.array([member.product for member in chunk], dtype=object), signs


def _add_side_suffix(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in columns})


def _compute_similarities(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    time_buckets = materialize(group_by_time_bucket(entries).drop("energy"))
    left, right = (
        _add_side_suffix(time_buckets, side, "product", "times", "weights")
        for side in "ab"
    )
    dot_product = F.arrow_udf(_sparse_dot_products, "double")(
        "times_a", "weights_a", "times_b", "weights_b"
    )
    return (
        salted_join(left, candidates, ["product_a"], "slab", salts=SMALL_SALT_COUNT)
        .join(right, ["product_b", "slab"])
        .select("product_a", "product_b", dot_product.alias("dot"))
        .groupBy("product_a", "product_b")
        .agg(*alias_columns(similarity=F.sum("dot")))
    )


def _sparse_dot_products(
    times_a: pa.Array, weights_a: pa.Array, times_b: pa.Array, weights_b: pa.Array
) -> pa.Array:
    """Compute a batch's dot products at once by mapping each row's time bucket to a disjoint key range."""

    def to_keys(times: pa.Array) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(times)), times.value_lengths())
        return (
            row_indices * TIME_BUCKET_SECONDS
            + times.flatten().to_numpy() % TIME_BUCKET_SECONDS
        )

    shared_keys, idx_a, idx_b = np.intersect1d(
        to_keys(times_a), to_keys(times_b), assume_unique=True, return_indices=True
    )
    terms = (
        weights_a.flatten().to_numpy()[idx_a] * weights_b.flatten().to_numpy()[idx_b]
    )
    return pa.array(
        np.bincount(shared_keys // TIME_BUCKET_SECONDS, terms, len(times_a)),
        pa.float64(),
    )
