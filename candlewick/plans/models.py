"""Queries that fit models to indicators computed from the cleaned price bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.models import forecasts
from candlewick.models.clusters import RegimeModel
from candlewick.models.hidden_states import VolatilityHmm, build_volatility_segments
from candlewick.models.patterns import (
    bar_patterns,
    build_labelled_patterns,
    find_similar_setups,
)
from candlewick.models.smoothing import fit_range_smoothing
from candlewick.models.structure import AnomalyModel, principal_components
from candlewick.plans.workspace import new_model_path
from candlewick.sources.tables import read_table

SCORED_FROM = date(2023, 7, 1)


def approx_similar_setups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each ticker's latest pattern among other tickers."""
    return find_similar_setups(bar_patterns(read_table(spark, folder, "price_bars")))


def fit_atr_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the smoothing factor that best predicts each ticker's next true range."""
    return fit_range_smoothing(read_table(spark, folder, "price_bars"))


def regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model of six market regimes, then assign each pattern to a regime."""
    patterns = bar_patterns(read_table(spark, folder, "price_bars"))
    path = new_model_path(spark)
    RegimeModel.fit(patterns).save(spark, path)
    return RegimeModel.load(spark, path).assign(patterns)


def indicator_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top three principal components of six correlated indicators."""
    return principal_components(bar_patterns(read_table(spark, folder, "price_bars")))


def direction_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a higher close five bars ahead.

    The model is trained on bars before July 2023 and scores bars from then on.
    """
    labelled_patterns = build_labelled_patterns(read_table(spark, folder, "price_bars"))
    return forecasts.forecast_direction(
        labelled_patterns, SCORED_FROM, new_model_path(spark)
    )


def range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the mean range of the next five bars.

    The model is trained on bars before July 2023 and scores bars from then on.
    """
    labelled_patterns = build_labelled_patterns(read_table(spark, folder, "price_bars"))
    return forecasts.forecast_range(
        labelled_patterns, SCORED_FROM, new_model_path(spark)
    )


def ticker_return_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a per-ticker regression of the next return on three indicators."""
    return forecasts.next_return_models(read_table(spark, folder, "price_bars"))


def unusual_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a market-wide anomaly model, then compute an anomaly score for each bar."""
    patterns = bar_patterns(read_table(spark, folder, "price_bars"))
    path = new_model_path(spark)
    AnomalyModel.fit(patterns).save(spark, path)
    return AnomalyModel.load(spark, path).score(patterns)


def hidden_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an HMM of low- and high-volatility regimes, then label each cleaned bar."""
    segments = build_volatility_segments(read_table(spark, folder, "price_bars"))
    path = new_model_path(spark)
    VolatilityHmm.fit(segments).save(spark, path)
    return VolatilityHmm.load(spark, path).label(segments)
