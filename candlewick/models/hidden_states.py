"""A two-state hidden Markov model of calm and turbulent regimes, fitted by Baum-Welch.

A bar's observation is the logarithm of its average true range over its close, standardised per
ticker, so states are relative to that ticker's own volatility. All tickers share one model.

Series are split into segments that are processed in parallel, so a ticker of any length is
distributed across the cluster. Each segment is first reduced to a 2 x 2 transfer matrix. Their
products give the exact forward and backward messages at the segment boundaries, so the posteriors
match those of a single forward-backward pass over the whole series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    floor,
    lit,
    log,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from candlewick.functions.numbers import clip
from candlewick.indicators.enrich import add_indicators
from candlewick.models.saved import SavedModel
from candlewick.operators.bars import (
    BAR_IDENTITY,
    select_core_columns,
    per_clean_series,
)
from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.operators.steps import POSITION
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage

# Minimum segment size. It grows as needed so that segments per series never exceed it.
SEGMENT_ROWS = 1024
OBSERVATION_BATCH_SIZE = 500_000
# Observations are clipped to this many standard deviations, so no outlier gets a state to itself.
MAX_OBSERVATION = 3.0
MIN_VARIANCE = 1e-2
MAX_PASSES = 200
# The fit has converged when the log-likelihood per observation improves by less than this.
CONVERGENCE_TOLERANCE = 1e-4


def build_volatility_segments(bars: DataFrame) -> DataFrame:
    """Group the clean bars into staged segments: ``ticker``, ``stretch``, ``bars``, ``readings``.

    ``stretch`` is the segment index, and ``alone`` flags a segment that covers a whole series.
    """

    def compute_observations(series: Series) -> DataFrame:
        observation = log(col("atr_14d") / col("close_price")).alias("reading")
        return add_indicators(series, "atr_14d").frame.select(
            *BAR_IDENTITY, POSITION, observation
        )

    df = stage(
        per_clean_series(select_core_columns(bars), compute_observations), "readings"
    )
    ticker_stats = df.groupBy("ticker").agg(
        avg("reading").alias("mean"),
        stddev_pop("reading").alias("deviation"),
        F.count("*").alias("length"),
    )
    z_score = try_divide(col("reading") - col("mean"), "deviation")
    element = struct(
        POSITION,
        struct("bar_id", "trading_date").alias("bars"),
        clip(z_score, -MAX_OBSERVATION, MAX_OBSERVATION).alias("readings"),
    )
    size = max(SEGMENT_ROWS, math.isqrt(df.count()))
    segment_index = floor((col(POSITION) - 1) / size)
    is_whole_series = col("length") <= size
    segments = (
        join_lookup(df, ticker_stats, ["ticker"])
        .groupBy(
            "ticker", segment_index.alias("stretch"), is_whole_series.alias("alone")
        )
        .agg(sort_array(collect_list(element)).alias("members"))
        .select("ticker", "stretch", "alone", "members.bars", "members.readings")
    )
    return stage(segments, "stretches")


@dataclass(frozen=True)
class VolatilityHmm(SavedModel):
    """Gaussian emissions and ``transitions[from][to]`` for states 0 (calm) and 1 (turbulent)."""

    means: list[float]
    variance: float
    transitions: list[list[float]]

    @classmethod
    def fit(cls, segments: DataFrame) -> VolatilityHmm:
        """Fit by EM: sum expected counts in Spark, then re-estimate the model on the driver."""
        model = cls([-0.7, 0.7], 0.5, [[0.97, 0.03], [0.03, 0.97]])
        log_likelihood = -np.inf
        for _ in range(MAX_PASSES):
            partial_sums = model._in_context(segments.drop("bars")).mapInArrow(
                model._expected_counts, "place long, total double"
            )
            rows = partial_sums.groupBy("place").sum("total").collect()
            totals = [total for _, total in sorted(rows)]
            if not totals or not totals[0]:
                return model
            model = _reestimate_model(np.array(totals))
            previous = log_likelihood
            log_likelihood = totals[1] / totals[0]
            if log_likelihood - previous < CONVERGENCE_TOLERANCE:
                return model
        raise RuntimeError(
            f"The volatility states did not settle within {MAX_PASSES} passes"
        )

    def label(self, segments: DataFrame) -> DataFrame:
        """Return each bar's most likely ``regime`` and its turbulence and switch probabilities.

        Posteriors also use later bars, so they have look-ahead bias and are not a live signal.
        """

        def compute_posteriors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(prefetch_batches(batches)):
                observations, mask = _to_observation_matrix(batch)
                posteriors = self._smooth(observations, batch)[0][:, :, 1].T[mask]
                tickers = batch["ticker"].take(np.nonzero(mask)[0])
                bars = batch["bars"].flatten()
                yield pa.record_batch(
                    {"ticker": tickers, "bar": bars, "belief": posteriors}
                )

        bar = col("bars")[0].alias("bar")
        schema = segments.select("ticker", bar).schema.add("belief", "double")
        is_turbulent = col("belief") > 0.5
        (_, to_turbulent), (to_calm, _) = self.transitions
        scored = self._in_context(segments).mapInArrow(compute_posteriors, schema)
        return scored.select(
            "bar.bar_id",
            "ticker",
            "bar.trading_date",
            when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            col("belief").alias("turbulent_probability"),
            when(is_turbulent, to_calm)
            .otherwise(to_turbulent)
            .alias("switch_probability"),
        )

    @property
    def _usual_turbulence(self) -> float:
        (_, to_turbulent), (to_calm, _) = self.transitions
        return to_turbulent / (to_turbulent + to_calm)

    def _in_context(self, segments: DataFrame) -> DataFrame:
        """Add the turbulent state's forward (``before``) and backward (``after``) messages."""
        key_ddl = segments.select("ticker", "stretch").schema.toDDL()
        split_series = segments.where("not alone")
        matrices = split_series.select("ticker", "stretch", "readings").mapInArrow(
            self._summed_up, f"{key_ddl}, matrix array<double>"
        )
        messages = matrices.groupBy("ticker").applyInArrow(
            lambda series: self._chained(series),
            f"{key_ddl}, before double, after double",
        )
        default_messages = {"before": lit(self._usual_turbulence), "after": lit(0.5)}
        whole_series = segments.where("alone").withColumns(default_messages)
        return whole_series.unionByName(
            split_series.join(messages, ["ticker", "stretch"])
        )

    def _summed_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's scaled transfer matrix: P(observations, next state | first state)."""
        for batch in _split_batches(batches):
            matrices = np.tile(np.eye(2), (len(batch), 1, 1))
            for density in self._densities(_to_observation_matrix(batch)[0]):
                joint = (matrices * density[:, None]).reshape(-1, 2) @ self.transitions
                matrices = (
                    joint.reshape(-1, 2, 2)
                    / joint.reshape(-1, 4).sum(axis=1)[:, None, None]
                )
            flat = pa.array(list(matrices.reshape(-1, 4)))
            yield batch.drop_columns("readings").append_column("matrix", flat)

    def _chained(self, series: pa.Table) -> pa.Table:
        def propagate(initial: float, matrices: np.ndarray) -> list[float]:
            messages = [initial]
            for matrix in matrices[:-1]:
                weights = np.array([1 - messages[-1], messages[-1]]) @ matrix
                messages.append(weights[1] / weights.sum())
            return messages

        series = series.sort_by("stretch")
        matrices = np.stack(series["matrix"].to_numpy()).reshape(-1, 2, 2)
        forward = propagate(self._usual_turbulence, matrices)
        backward = propagate(0.5, matrices[::-1].swapaxes(1, 2))[::-1]
        boundaries = series.drop_columns("matrix").append_column("before", [forward])
        return boundaries.append_column("after", [backward])

    def _expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the E-step sufficient statistics for each batch.

        In order: observation count, log-likelihood, sum of squares, per-state weights, per-state
        weighted sums, and transition counts.
        """
        for batch in _split_batches(batches):
            observations, _ = _to_observation_matrix(batch)
            posteriors, pair_posteriors, evidence = self._smooth(observations, batch)
            is_observed = ~np.isnan(observations)
            values = observations[is_observed]
            weights = posteriors[is_observed]
            scalars = [
                is_observed.sum(),
                np.log(evidence[is_observed]).sum(),
                values @ values,
            ]
            pair_counts = pair_posteriors[is_observed].sum(axis=0).ravel()
            totals = np.concatenate(
                [scalars, weights.sum(axis=0), values @ weights, pair_counts]
            )
            yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    def _densities(self, observations: np.ndarray) -> np.ndarray:
        """Return emission densities by state. Missing observations get 1, adding no evidence."""
        diffs = observations[:, :, None] - self.means
        density = np.exp(-(diffs**2) / (2 * self.variance)) / np.sqrt(
            2 * np.pi * self.variance
        )
        return np.maximum(np.nan_to_num(density, nan=1.0), 1e-100)

    def _smooth(
        self, observations: np.ndarray, context: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward on all segments; return state and pair posteriors, and evidence."""
        transitions = np.array(self.transitions)
        density = self._densities(observations)
        messages = (context[side].to_numpy() for side in ("before", "after"))
        prior, beta = (np.column_stack([1 - message, message]) for message in messages)
        forward = np.empty_like(density)
        backward = np.empty_like(density)
        evidence = np.empty_like(observations)
        for step in range(len(observations)):
            joint = prior * density[step]
            evidence[step] = joint.sum(axis=1)
            forward[step] = joint / evidence[step, :, None]
            prior = forward[step] @ transitions
        density /= evidence[:, :, None]
        beta /= (prior * beta).sum(axis=1, keepdims=True)
        for step in reversed(range(len(observations))):
            backward[step] = beta
            beta = density[step] * (beta @ transitions.T)
        pair_posteriors = forward[:, :, :, None] * transitions * backward[:, :, None, :]
        return np.minimum(pair_posteriors.sum(axis=3), 1.0), pair_posteriors, evidence


def _reestimate_model(totals: np.ndarray) -> VolatilityHmm:
    """Run the M-step. Add-one smoothing keeps the transition probabilities above zero."""
    (count, _, sum_squares), weights, sums, pair_counts = np.split(totals, [3, 5, 7])
    means = sums / np.maximum(weights, 1e-12)
    pair_counts = pair_counts.reshape(2, 2) + 1
    variance = max((sum_squares - means @ sums) / count, MIN_VARIANCE)
    order = np.argsort(means)
    transitions = (pair_counts / pair_counts.sum(axis=1, keepdims=True))[
        np.ix_(order, order)
    ]
    return VolatilityHmm(means[order].tolist(), float(variance), transitions.tolist())


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = (
            OBSERVATION_BATCH_SIZE
            // pc.max(pc.list_value_length(batch["readings"])).as_py()
            + 1
        )
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _to_observation_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a NaN-padded (step, segment) matrix and a (segment, step) mask of unpadded entries."""
    lengths = pc.list_value_length(batch["readings"]).to_numpy()
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    observations = np.full(mask.shape, np.nan)
    observations[mask] = pc.list_flatten(batch["readings"]).to_numpy(
        zero_copy_only=False
    )
    return observations.T.copy(), mask
