"""Volatility regime detection with a two-state (calm, turbulent) hidden Markov model.

All products share one model, whose observations are candle spreads relative to the product's geometric mean.
Histories are split into sequences of bounded length, but the Markov chain spans each full history. The
first pass reduces every sequence to a 2x2 transfer matrix. Forward and backward scans over a product's
matrices give each sequence its boundary conditions, which initialise the second pass.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions import prices
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import alias_columns, salted_join
from wickwork.operators.series import (
    BLOCK_COLUMN,
    PRODUCT_HISTORY,
    collapse_runs,
    unchanged,
)
from wickwork.runtime import materialize, with_size_stats, task_count
from wickwork.schemas import CANDLE_KEY

log = logging.getLogger(__name__)

SEQUENCE_ROWS = 1_024
_SEQUENCES_PER_BATCH = 512

# Within a regime, relative spreads follow a gamma distribution of this shape. They are clipped so
# that trading halts and price outliers do not form a regime of their own.
_GAMMA_SHAPE = 5.0
_LOWEST, _HIGHEST = 0.25, 6.0


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: the mean relative spread of each regime (calm first) and the transition probabilities."""

    means: np.ndarray
    transitions: np.ndarray
    converged: bool = False

    def in_context(self, sequences: DataFrame) -> DataFrame:
        """Add ``before``, each sequence's initial state distribution given all earlier observations, and
        ``after``, the likelihood of all later observations given the next state (null at the end of a history).
        """
        join_keys = ["product", "first"]
        key_schema = "product string, first bigint"
        boundary_conditions = (
            sequences.select(*join_keys, "relative")
            .mapInPandas(self._transfers, f"{key_schema}, matrix array<double>")
            .repartition(task_count(sequences.sparkSession), "product")
            .sortWithinPartitions(*join_keys)
            .mapInPandas(
                self._scan, f"{key_schema}, before array<double>, after array<double>"
            )
        )
        return sequences.join(boundary_conditions, join_keys)

    def _evidence(
        self, sequences: pd.Series
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return observations, validity mask and emission likelihoods by (step, sequence), padded to max length + 1."""
        lengths = sequences.map(len).to_numpy()
        is_valid = np.arange(lengths.max() + 1) < lengths[:, None]
        observations = np.ones(is_valid.shape)
        observations[is_valid] = np.concatenate(sequences.to_list())
        observations = observations.T[..., None]
        is_valid = is_valid.T[..., None]
        density = np.exp(
            -_GAMMA_SHAPE * (observations / self.means + np.log(self.means))
        )
        return observations, is_valid, np.where(is_valid, density, 1.0)

    def _transfers(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batch_by_length(batches):
            matrices = np.tile(np.eye(2), (len(batch), 1, 1))
            for _, is_valid, emissions in zip(*self._evidence(batch["relative"])):
                updated = (matrices * emissions[:, None, :]) @ self.transitions
                matrices = np.where(
                    is_valid[..., None],
                    updated / updated.sum(axis=(1, 2), keepdims=True),
                    matrices,
                )
            yield batch.drop(columns="relative").assign(
                matrix=list(matrices.reshape(-1, 4))
            )

    def _scan(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scan the transfer matrices forward and backward, vectorised across the products in each batch."""
        for batch in _rebatch_by_product(batches):
            matrices = np.stack(batch["matrix"].to_list()).reshape(-1, 2, 2)
            before = np.tile(
                [self.transitions[1, 0], self.transitions[0, 1]], (len(batch), 1)
            )
            after = np.ones_like(before)
            products = batch["product"].to_numpy()
            is_first = np.append(True, products[1:] != products[:-1])
            is_last = np.roll(is_first, -1)
            idx = np.flatnonzero(is_first)
            while len(idx := idx[~is_last[idx]] + 1):
                before[idx] = _normalise(
                    np.einsum("ni,nij->nj", before[idx - 1], matrices[idx - 1])
                )
            idx = np.flatnonzero(is_last)
            while len(idx := idx[~is_first[idx]] - 1):
                after[idx] = _normalise(
                    np.einsum("nij,nj->ni", matrices[idx + 1], after[idx + 1])
                )
            nullable_after = [
                None if last else likelihood for likelihood, last in zip(after, is_last)
            ]
            yield batch.drop(columns="matrix").assign(
                before=list(before), after=nullable_after
            )

    def _infer(
        self, sequences: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run forward-backward and return padded observations, state posteriors and expected transition counts."""
        observations, is_valid, emissions = self._evidence(sequences["relative"])
        # The first padding step after a sequence holds the likelihood of the rest of its history.
        non_final_idx = np.flatnonzero(sequences["after"].notna())
        transition_mask = is_valid.copy()
        next_step = is_valid.sum(axis=(0, 2))[non_final_idx], non_final_idx
        emissions[next_step], transition_mask[next_step] = (
            np.reshape(sequences["after"].dropna().to_list(), (-1, 2)),
            True,
        )

        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        prior = np.stack(sequences["before"])
        for step in range(len(emissions)):
            forward[step] = _normalise(prior * emissions[step])
            prior = forward[step] @ self.transitions
        for step in range(len(emissions) - 1, 0, -1):
            backward[step - 1] = _normalise(
                (backward[step] * emissions[step]) @ self.transitions.T
            )

        joint_probs = (
            forward[:-1, :, :, None]
            * self.transitions
            * (backward * emissions)[1:, :, None, :]
        )
        joint_probs = (
            joint_probs
            / joint_probs.sum(axis=(2, 3), keepdims=True)
            * transition_mask[1:, :, :, None]
        )
        return (
            observations,
            _normalise(forward * backward) * is_valid,
            joint_probs.sum(axis=(0, 1)),
        )

    def statistics(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batch_by_length(batches):
            observations, posteriors, transition_counts = self._infer(batch)
            sums = np.vstack(
                [
                    posteriors.sum(axis=(0, 1)),
                    (posteriors * observations).sum(axis=(0, 1)),
                    transition_counts,
                ]
            )
            yield pd.DataFrame({"slot": np.arange(sums.size), "value": sums.ravel()})

    def decode(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _batch_by_length(batches):
            _, posteriors, _ = self._infer(batch)
            turbulent_probs = [
                row[: len(sequence)]
                for row, sequence in zip(posteriors[..., 1].T, batch["relative"])
            ]
            yield batch[["product", "timestamp", "spread_pct"]].assign(
                turbulence=turbulent_probs
            )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _batch_by_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batch sequences of similar length together to minimise padding."""
    for batch in batches:
        by_length = np.argsort(
            [len(sequence) for sequence in batch["relative"]], kind="stable"
        )
        for offset in range(0, len(batch), _SEQUENCES_PER_BATCH):
            yield batch.iloc[np.sort(by_length[offset : offset + _SEQUENCES_PER_BATCH])]


def _rebatch_by_product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch rows so that no product spans two batches. The input must be sorted by product."""
    buffered = None
    for batch in filter(len, batches):
        pdf = pd.concat([buffered, batch], ignore_index=True)
        products = pdf["product"].to_numpy()
        if split_idx := np.argmax(products == products[-1:]):
            yield pdf.iloc[:split_idx]
        buffered = pdf.iloc[split_idx:]
    if buffered is not None:
        yield buffered


def build_spread_sequences(
    candles: DataFrame, sequence_rows: int = SEQUENCE_ROWS
) -> DataFrame:
    """Split each history into sequences, stored as arrays of ``timestamp``, ``spread_pct`` and ``relative`` spread."""
    spreads = candles.select(*CANDLE_KEY, prices.spread_pct().alias("spread_pct"))
    geometric_means = spreads.groupBy("product").agg(
        F.exp(F.avg(F.log("spread_pct"))).alias("typical")
    )
    relative_spread = F.least(
        F.greatest(F.try_divide("spread_pct", "typical"), F.lit(_LOWEST)),
        F.lit(_HIGHEST),
    )
    sequence_idx = floor_div(
        F.row_number().over(PRODUCT_HISTORY.within_block) - 1, sequence_rows
    )
    entry = F.struct("timestamp", "spread_pct", relative_spread.alias("relative"))
    return (
        PRODUCT_HISTORY.split(
            salted_join(
                spreads, with_size_stats(geometric_means), ["product"], "timestamp"
            )
        )
        .withColumn("piece", sequence_idx)
        .groupBy("product", BLOCK_COLUMN, "piece")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.min("timestamp").alias("first"),
        )
        .select(
            "product",
            "first",
            "entries.timestamp",
            "entries.spread_pct",
            "entries.relative",
        )
    )


def fit_regimes(
    sequences: DataFrame, max_iterations: int = 100, tolerance: float = 0.02
) -> RegimeModel:
    """Fit the HMM with Baum-Welch, setting ``converged`` once every mean's relative change is within ``tolerance``."""
    model = RegimeModel(np.array([0.9, 2.0]), np.array([[0.98, 0.02], [0.06, 0.94]]))
    for _ in range(max_iterations):
        sequences_with_context = model.in_context(sequences).select(
            "relative", "before", "after"
        )
        partial_sums = sequences_with_context.mapInPandas(
            model.statistics, "slot int, value double"
        )
        sums = np.zeros((4, 2))
        for slot, value in partial_sums.groupBy("slot").sum("value").collect():
            sums.flat[slot] = value
        # Add one pseudo-observation from the previous model so that an unobserved regime stays well defined.
        means = (sums[1] + model.means) / (sums[0] + 1)
        order = np.argsort(means)
        transitions = _normalise(sums[2:] + model.transitions)[np.ix_(order, order)]
        previous = model
        model = RegimeModel(means[order], transitions)
        if np.allclose(model.means, previous.means, rtol=tolerance):
            return replace(model, converged=True)
    log.warning(
        "the regime model has not converged after %s iterations", max_iterations
    )
    return model


def detect_regimes(candles: DataFrame, sequence_rows: int = SEQUENCE_ROWS) -> DataFrame:
    """Split each history into alternating calm and turbulent periods, with the model's ``confidence``."""
    sequences = materialize(build_spread_sequences(candles, sequence_rows))
    model = fit_regimes(sequences)
    decoded_schema = "product string, timestamp array<bigint>, spread_pct array<double>, turbulence array<double>"
    turbulent_prob = F.col("turbulence")
    n = F.col("n_candles")
    labelled_df = (
        model.in_context(sequences)
        .mapInPandas(model.decode, decoded_schema)
        .select(
            "product", F.inline(F.arrays_zip("timestamp", "spread_pct", turbulent_prob))
        )
        .withColumns(
            {
                "turbulent": turbulent_prob > 0.5,
                "certainty": F.greatest(turbulent_prob, 1 - turbulent_prob),
                "last_timestamp": F.col("timestamp"),
                "n_candles": F.lit(1),
            }
        )
    )
    aggregations = {
        "timestamp": F.min,
        **dict.fromkeys(("last_timestamp", "turbulent"), F.max),
        **dict.fromkeys(("n_candles", "spread_pct", "certainty"), F.sum),
    }
    runs = collapse_runs(
        labelled_df, PRODUCT_HISTORY, unchanged("turbulent"), aggregations
    )
    return runs.select(
        "product",
        *alias_columns(
            first_timestamp=F.col("timestamp"),
            last_timestamp=F.col("last_timestamp"),
            regime=F.when(F.col("turbulent"), "turbulent").otherwise("calm"),
            n_candles=n,
            mean_spread_pct=F.col("spread_pct") / n,
            confidence=F.col("certainty") / n,
        ),
    )
