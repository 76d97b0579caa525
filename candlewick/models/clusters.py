"""Cluster bars into market regimes by k-means over their standardised patterns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    struct,
)

from candlewick.frames import run_concurrently
from candlewick.functions.numbers import varies
from candlewick.models.moments import Moments
from candlewick.models.patterns import FEATURES
from candlewick.models.saved import SavedModel
from candlewick.operators.bars import BAR_IDENTITY

Centres = list[list[float]]

TRIALS = 3
TRIAL_ITERATIONS = 15
MAX_PASSES = 100
# The fit has converged when at most this fraction of the bars would be reassigned.
CONVERGENCE_THRESHOLD = 0.015
# Each Spark k-means run caches its input, so larger inputs are pre-aggregated into a grid.
MOST_CACHED_BARS = 1_000_000
# Bin edges for each standardised feature. The resulting grid has at most a million cells.
CELL_BOUNDARIES = (-8.0, -3.0, -1.2, -0.5, 0.0, 0.5, 1.2, 3.0, 8.0)
# Number of candidates sampled per initial centre in greedy k-means++.
DRAWS = 8


@dataclass(frozen=True)
class RegimeModel(SavedModel):
    """Feature scaling, the centres used for assignment (``anchors``), and the cluster means."""

    mean: list[float]
    scale: list[float]
    anchors: Centres
    centres: Centres

    @classmethod
    def fit(cls, patterns: DataFrame, count: int = 6, seed: int = 0) -> RegimeModel:
        """Run Lloyd's algorithm over all bars until it converges.

        It is initialised with the best of several short k-means runs, also over all bars, which
        guards against a poor local optimum. If there are too many bars to cache, those runs use the
        cell means of a fixed grid, weighted by bar count.
        """
        moments = Moments.of(patterns, FEATURES)
        mean = moments.mean.tolist()
        scale = moments.scale.tolist()
        if not moments.count:
            return cls(mean, scale, [mean], [mean])
        points = _standardise(patterns, mean, scale).select(*FEATURES)
        init_fn = (
            _fit_best_centres
            if moments.count <= MOST_CACHED_BARS
            else _fit_best_grid_centres
        )
        return cls(
            mean,
            scale,
            *_iterate_to_convergence(points, init_fn(points, count, seed), count),
        )

    def assign(self, patterns: DataFrame) -> DataFrame:
        """Return each bar's ``regime`` and its ``distance`` from that regime's centre."""
        points = _standardise(patterns, self.mean, self.scale)
        regime = _find_nearest_centre(self.anchors).alias("regime")
        distance = sqrt(get(_squared_distances(self.centres), "regime")).alias(
            "distance"
        )
        return points.select("*", regime).select(*BAR_IDENTITY, "regime", distance)


def _standardise(
    patterns: DataFrame, mean: list[float], scale: list[float]
) -> DataFrame:
    scaling = zip(FEATURES, mean, scale)
    return patterns.withColumns(
        {name: (col(name) - mu) * factor for name, mu, factor in scaling}
    )


def _squared_distances(centres: Centres) -> Column:
    diffs = (
        [f"({name} - {mu:.17e})" for name, mu in zip(FEATURES, centre)]
        for centre in centres
    )
    return array(
        *(expr(" + ".join(f"{diff} * {diff}" for diff in terms)) for terms in diffs)
    )


def _find_nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _iterate_to_convergence(
    points: DataFrame, anchors: Centres, count: int
) -> tuple[Centres, Centres]:
    """Return anchors and their cluster means once both give nearly the same assignments."""
    centres, _ = _run_lloyd_iteration(points, anchors, anchors)
    for _ in range(MAX_PASSES):
        farthest_point = (
            _find_farthest_point(points, centres) if len(centres) < count else None
        )
        candidates = [*centres, farthest_point] if farthest_point else centres
        next_centres, reassigned = _run_lloyd_iteration(points, candidates, anchors)
        if (
            len(anchors) == len(centres) == len(candidates)
            and reassigned <= CONVERGENCE_THRESHOLD
        ):
            return anchors, centres
        anchors, centres = candidates, next_centres
    raise RuntimeError(f"The regimes did not settle within {MAX_PASSES} passes")


def _run_lloyd_iteration(
    points: DataFrame, anchors: Centres, previous: Centres
) -> tuple[Centres, float]:
    """Return the non-empty cluster means and the fraction of bars reassigned since ``previous``."""
    regimes = points.withColumn("regime", _find_nearest_centre(anchors)).groupBy(
        "regime"
    )
    stats = regimes.agg(
        array(*map(avg, FEATURES)).alias("mean"),
        count_if(col("regime") != _find_nearest_centre(previous)).alias("moved"),
        F.count("*").alias("bars"),
    )
    rows = sorted(stats.collect())
    reassigned = sum(row.moved for row in rows) / sum(row.bars for row in rows)
    return [row.mean for row in rows], reassigned


def _find_farthest_point(points: DataFrame, centres: Centres) -> list[float] | None:
    """Return the pattern farthest from its centre, to seed a new regime.

    Returns ``None`` if every regime contains only one distinct pattern.
    """
    pattern = array(*FEATURES)
    squared_distance = array_min(_squared_distances(centres))
    regimes = points.groupBy(_find_nearest_centre(centres)).agg(
        F.max(struct(squared_distance, pattern.alias("pattern"))).alias("farthest"),
        varies(pattern).alias("mixed"),
    )
    return regimes.where("mixed").agg(F.max("farthest")["pattern"]).first()[0]


def _fit_best_centres(points: DataFrame, count: int, seed: int) -> Centres:
    if count == 1:
        return [[0.0] * len(FEATURES)]
    vectors = points.select(array_to_vector(array(*FEATURES)).alias("features"))
    trials = (
        KMeans(k=count, seed=seed + trial, maxIter=TRIAL_ITERATIONS)
        for trial in range(TRIALS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(trial.fit, vectors) for trial in trials)
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best.clusterCenters()]


def _fit_best_grid_centres(points: DataFrame, count: int, seed: int) -> Centres:
    means, sizes = _aggregate_grid_cells(points)
    rngs = (np.random.default_rng((seed + trial) % 2**64) for trial in range(TRIALS))
    fitted = (_trial(means, sizes, count, rng) for rng in rngs)
    return min(
        fitted,
        key=lambda centres: _squared_distance_matrix(means, centres).min(axis=0)
        @ sizes,
    ).tolist()


def _aggregate_grid_cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and bar count of each non-empty grid cell."""
    cell_id = lit(0)
    for name in FEATURES:
        bin_index = sum((col(name) > edge).cast("int") for edge in CELL_BOUNDARIES)
        cell_id = cell_id * (len(CELL_BOUNDARIES) + 1) + bin_index
    aggregates = [
        F.count("*").alias("bars"),
        *(avg(name).alias(name) for name in FEATURES),
    ]
    cells = (
        points.groupBy(cell_id.alias("cell")).agg(*aggregates).toArrow().sort_by("cell")
    )
    return (
        np.column_stack([cells[name].to_numpy() for name in FEATURES]),
        cells["bars"].to_numpy(),
    )


def _trial(
    means: np.ndarray, sizes: np.ndarray, count: int, random: np.random.Generator
) -> np.ndarray:
    """Fit up to ``count`` centres by weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = random.choice(means, 1, p=sizes / sizes.sum())
    while (
        len(centres) < count
        and (
            costs := _squared_distance_matrix(means, centres).min(axis=0) * sizes
        ).any()
    ):
        candidates = random.choice(means, DRAWS, p=costs / costs.sum())
        best = (
            np.minimum(_squared_distance_matrix(means, candidates) * sizes, costs)
            .sum(axis=1)
            .argmin()
        )
        centres = np.vstack([centres, candidates[best]])
    for _ in range(TRIAL_ITERATIONS):
        assignments = _squared_distance_matrix(means, centres).argmin(axis=0)
        masks = (assignments == regime for regime in np.unique(assignments))
        centres = np.array([np.average(means[mask], 0, sizes[mask]) for mask in masks])
    return centres


def _squared_distance_matrix(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.array([((means - centre) ** 2).sum(axis=1) for centre in centres])
