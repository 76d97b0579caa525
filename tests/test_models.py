"""Validate models and estimates against NumPy reference implementations on the same rows."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand
from pytest import approx

from candlewick.frames import create_report_frame
from candlewick.models import clusters, forecasts, hidden_states
from candlewick.models.forecasts import forecast_direction, forecast_range
from candlewick.models.hidden_states import VolatilityHmm, build_volatility_segments
from candlewick.models.patterns import FEATURES, build_labelled_patterns
from candlewick.models.structure import AnomalyModel, principal_components
from candlewick.plans import models
from candlewick.plans.sql import load_statement
from tests.builders import make_bar, frame, make_rising_bars, values
from tests.compare import run_sql

CUTOFF = pd.Timestamp(models.SCORED_FROM)


@pytest.fixture(scope="module", params=["faulty", "market"])
def folder(request, awkward_market, data_root) -> str:
    return awkward_market if request.param == "faulty" else str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def clean(folder) -> pd.DataFrame:
    return (
        run_sql(load_statement("clean_indicators"), folder).to_pandas().sort_values("i")
    )


@pytest.fixture(scope="module")
def patterns(folder) -> pd.DataFrame:
    return (
        run_sql(load_statement("bar_patterns"), folder)
        .to_pandas()
        .set_index("bar_id")
        .sort_index()
    )


def to_pandas_by_bar_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("bar_id").sort_index()


def split_at_cutoff(patterns: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        patterns[patterns.known_at < CUTOFF],
        patterns[patterns.trading_date >= CUTOFF],
    )


def build_design_matrix(patterns: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.stack(patterns.pattern), np.ones(len(patterns))])


def test_principal_components(spark, folder, patterns):
    correlation = np.corrcoef(np.stack(patterns.pattern).T)
    result = models.indicator_components(spark, folder).toPandas()
    eigenvalues = np.linalg.eigvalsh(correlation)[::-1]
    assert len(result) == 18
    for component, rows in result.groupby("component"):
        loadings = rows.set_index("feature").loading[list(FEATURES)].to_numpy()
        assert list(rows.variance_share) == approx([eigenvalues[component - 1] / 6] * 6)
        assert correlation @ loadings == approx(eigenvalues[component - 1] * loadings)
        assert (loadings @ loadings, loadings.max()) == approx(
            (1, np.abs(loadings).max())
        )


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, folder, patterns):
    centred = np.stack(patterns.pattern) - np.stack(patterns.pattern).mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(centred.T, ddof=0)) * centred).sum(axis=1)
    result = to_pandas_by_bar_id(models.unusual_bars(spark, folder))
    assert list(result.index) == list(patterns.index)
    np.testing.assert_allclose(result.score, scores, rtol=1e-7)
    assert list(result.unusual) == list(scores > 22.458)


def test_regimes_are_settled_and_as_tight_as_plain_k_means(spark, folder, patterns):
    points = np.stack(patterns.pattern)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        return np.stack(
            [np.linalg.norm(points - centroid, axis=1) for centroid in centroids],
            axis=1,
        )

    def compute_kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(6, size=len(points))
        for _ in range(60):
            labels = compute_distances(labels).argmin(axis=1)
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    result = to_pandas_by_bar_id(models.regime_clusters(spark, folder))
    regimes = result.regime.to_numpy()
    distances = compute_distances(regimes)
    assert set(regimes) == set(range(6))
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(points)), regimes]
    )
    assert (distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert (result.distance**2).sum() <= 1.1 * np.median(
        [compute_kmeans_inertia(seed) for seed in range(5)]
    )


def test_direction_holdout_log_loss_is_no_worse_than_logistic_regression(
    spark, folder, patterns
):
    train, holdout = split_at_cutoff(patterns)
    inputs = build_design_matrix(train)
    weights = np.zeros(7)
    for _ in range(15):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        weights += np.linalg.solve(hessian, inputs.T @ (train.went_up - probs))

    def compute_log_loss(probs) -> float:
        return -np.log(
            holdout.went_up * probs + (1 - holdout.went_up) * (1 - probs)
        ).mean()

    result = to_pandas_by_bar_id(models.direction_classifier(spark, folder))
    assert result.went_up.equals(holdout.went_up)
    reference_probs = 1 / (1 + np.exp(-build_design_matrix(holdout) @ weights))
    assert (
        compute_log_loss(result.probability) <= compute_log_loss(reference_probs) + 1e-3
    )


def test_range_forecast_matches_least_squares_on_holdout(spark, folder, patterns):
    train, holdout = split_at_cutoff(patterns)
    weights = np.linalg.lstsq(
        build_design_matrix(train), train.actual_range, rcond=None
    )[0]
    result = to_pandas_by_bar_id(models.range_forecast(spark, folder))
    np.testing.assert_allclose(result.actual_range, holdout.actual_range, atol=1e-9)
    np.testing.assert_allclose(
        result.predicted_range,
        (build_design_matrix(holdout) @ weights).clip(0),
        atol=1e-7,
    )


def test_similar_setups_match_exact_nearest_neighbours(spark, folder, patterns):
    result = models.approx_similar_setups(spark, folder).toPandas().sort_values("place")
    probe_ids = patterns.groupby("ticker").trading_date.idxmax()
    points = np.stack(patterns.pattern)
    assert dict(zip(result.ticker, result.probe_bar_id)) == probe_ids.to_dict()
    for ticker, matches in result.groupby("ticker"):
        diffs = points[patterns.ticker != ticker] - patterns.pattern[probe_ids[ticker]]
        nearest_distances = np.sort(np.linalg.norm(diffs, axis=1))[:10]
        assert list(matches.distance) == approx(list(nearest_distances), abs=1e-7)


def test_ridge_models(spark, folder, clean):
    labelled = clean.assign(
        target=100 * (clean.groupby("ticker").c.shift(-1) / clean.c - 1), one=1.0
    )
    columns = ["one", "rsi_14d", "roc_12d", "cmf_20d"]
    expected = {}
    for ticker, group in labelled.dropna(subset=[*columns, "target"]).groupby("ticker"):
        inputs = group[columns].to_numpy() / [1, 100, 100, 1]
        weights = np.linalg.solve(
            inputs.T @ inputs + np.diag([0, 1, 1, 1]), inputs.T @ group.target
        )
        rmse = np.sqrt(((inputs @ weights - group.target) ** 2).mean())
        if len(group) >= 60:
            expected[ticker] = approx((len(group), *weights, rmse), abs=1e-7)
    result = models.ticker_return_models(spark, folder).collect()
    assert {row.ticker: row[1:] for row in result} == expected


def test_fitted_smoothing_rmse_is_near_grid_search_optimum(
    spark, folder, clean, either_route
):
    def compute_rmse(true_ranges: np.ndarray, weights: np.ndarray) -> np.ndarray:
        level, sse = true_ranges[:14].mean(), 0
        for value in true_ranges[14:]:
            sse = sse + (value - level) ** 2
            level = (1 - weights) * level + weights * value
        return np.sqrt(sse / (len(true_ranges) - 14))

    by_ticker = clean.groupby("ticker").tr
    true_ranges = {
        ticker: group.to_numpy() for ticker, group in by_ticker if len(group) >= 60
    }
    result = models.fit_atr_smoothing(spark, folder).collect()
    assert {row.ticker: row.bar_count for row in result} == {
        t: len(r) for t, r in true_ranges.items()
    }
    for row in result:
        candidates = np.concatenate([[1 / 14, row.weight], np.geomspace(0.01, 1, 1500)])
        default_rmse, fitted_rmse, *grid_rmses = compute_rmse(
            true_ranges[row.ticker], candidates
        )
        assert (row.default_error, row.fitted_error) == approx(
            (default_rmse, fitted_rmse)
        )
        assert (
            0.01 <= row.weight <= 1
            and row.fitted_error <= 1.001 * min(grid_rmses) + 1e-9
        )


def test_hmm_recovers_synthetic_turbulent_periods(spark):
    is_turbulent = np.arange(1500) // 150 % 2 == 1
    amplitudes = np.random.default_rng(5).uniform(0.2, 1.8, 1500) * np.where(
        is_turbulent, 3, 1
    )
    bars = [
        make_bar(i, ticker, 100 + scale * amplitude, 100 - scale * amplitude, 100, 1)
        for ticker, scale in [("quiet", 0.1), ("wild", 4)]
        for i, amplitude in enumerate(amplitudes, start=1)
    ]
    segments = build_volatility_segments(frame(spark, bars + make_rising_bars(3)))
    model = VolatilityHmm.fit(segments)
    labels = model.label(segments)
    assert model.transitions[0][1] == approx(1 / 150, rel=0.5)
    assert labels.count() == 3003
    for ticker in ("quiet", "wild"):
        regimes = np.array(values(labels.where(col("ticker") == ticker))["regime"])
        assert ((regimes == "turbulent") == is_turbulent).mean() > 0.9


def test_hmm_posteriors_propagate_across_segments_and_long_gaps(spark):
    observations = np.random.default_rng(1).normal(np.repeat([-0.3, 0.3, -0.3], 200), 1)
    observations[250:450] = np.nan
    transitions = np.array([[0.9995, 0.0005], [0.001, 0.999]])
    emissions = np.nan_to_num(
        np.exp(-((observations[:, None] - [-0.3, 0.3]) ** 2) / 2), nan=1.0
    )
    forward = [np.array([2 / 3, 1 / 3]) * emissions[0]]
    backward = [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_emission)
        backward.append(
            transitions @ (backward_emission * backward[-1] / backward[-1].sum())
        )
    joint = np.array(forward) * backward[::-1]

    rows = [
        (
            "A",
            segment_id,
            False,
            [(int(i), None) for i in indices],
            observations[indices].tolist(),
        )
        for segment_id, indices in enumerate(
            np.split(np.arange(600), range(64, 600, 64))
        )
    ]
    bars_ddl = "bars array<struct<bar_id: long, trading_date: date>>"
    schema = f"ticker string, stretch long, alone boolean, {bars_ddl}, readings array<double>"
    model = VolatilityHmm([-0.3, 0.3], 1.0, transitions.tolist())
    labels = model.label(create_report_frame(spark, rows, schema))
    expected = joint[:, 1] / joint.sum(axis=1)
    np.testing.assert_allclose(
        values(labels)["turbulent_probability"], expected, atol=1e-10
    )


def test_fit_raises_when_not_converged(spark, awkward_market, monkeypatch):
    monkeypatch.setattr(hidden_states, "MAX_PASSES", 1)
    monkeypatch.setattr(forecasts, "MAX_PASSES", 1)
    for query in (models.hidden_regimes, models.direction_classifier):
        with pytest.raises(RuntimeError, match="did not settle"):
            query(spark, awkward_market)


def test_hmm_labels_every_clean_bar_with_few_regime_switches(spark, folder, clean):
    result = to_pandas_by_bar_id(models.hidden_regimes(spark, folder)).sort_values(
        ["ticker", "trading_date"]
    )
    assert sorted(result.index) == sorted(clean.bar_id)
    assert result.turbulent_probability.between(0, 1).all()
    assert set(result.regime) == {"calm", "turbulent"}
    assert (result.regime != result.regime.shift()).mean() < 0.1


def test_degenerate_patterns(spark, tmp_path):
    rising_df = build_labelled_patterns(frame(spark, make_rising_bars(60)))
    path = f"{tmp_path}/model.json"
    early_cutoff = date(2024, 1, 1)
    late_cutoff = date(2024, 2, 15)
    assert principal_components(rising_df).isEmpty()
    assert set(values(AnomalyModel.fit(rising_df).score(rising_df))["unusual"]) == {
        None
    }
    assert set(
        values(forecast_direction(rising_df, early_cutoff, path))["probability"]
    ) == {None}
    assert set(
        values(forecast_range(rising_df, early_cutoff, path))["predicted_range"]
    ) == {None}
    assert all(
        0.99 < p < 1
        for p in values(forecast_direction(rising_df, late_cutoff, path))["probability"]
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_rare_patterns_form_separate_clusters(spark, distinct):
    rows = [(i, "A", None, *[0.1 * min(i, distinct - 1)] * 6) for i in range(3000)]
    features_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"bar_id long, ticker string, trading_date date, {features_ddl}"
    patterns = create_report_frame(spark, rows, schema)
    result = values(clusters.RegimeModel.fit(patterns).assign(patterns))
    assert set(result["regime"]) == set(range(distinct))
    assert max(result["distance"]) == approx(0, abs=1e-6)


def test_clustering_trials_use_grid_cells_weighted_by_bar_count(spark, monkeypatch):
    calls, original_trial = [], clusters._trial

    def record_trial(means, sizes, *args):
        calls.append((len(means), sizes.sum()))
        return original_trial(means, sizes, *args)

    monkeypatch.setattr(clusters, "_trial", record_trial)
    monkeypatch.setattr(clusters, "MOST_CACHED_BARS", 0)
    noisy_one_hot_columns = (
        ((col("id") % 6 == index).cast("int") + rand(index) / 100).alias(name)
        for index, name in enumerate(FEATURES)
    )
    model = clusters.RegimeModel.fit(spark.range(60_000).select(*noisy_one_hot_columns))
    assert calls == [(6, 60_000)] * clusters.TRIALS
    assert sorted(np.argmax(model.centres, axis=1)) == list(range(6))


def test_grid_initialisation_preserves_cluster_quality(
    spark, folder, patterns, monkeypatch
):
    monkeypatch.setattr(clusters, "MOST_CACHED_BARS", 0)
    test_regimes_are_settled_and_as_tight_as_plain_k_means(spark, folder, patterns)
