"""Regression models that forecast price direction, range and returns from indicators."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    greatest,
    lit,
    sqrt,
    to_date,
    var_pop,
)

from candlewick.functions.numbers import clip, percent_change, total
from candlewick.indicators.enrich import add_indicators
from candlewick.models.moments import Moments, linear_combination
from candlewick.models.patterns import FEATURES
from candlewick.models.saved import SavedModel
from candlewick.operators.bars import (
    BAR_IDENTITY,
    select_core_columns,
    per_clean_series,
)
from candlewick.operators.steps import Shift
from candlewick.operators.whole_series import Series

log = logging.getLogger(__name__)

# Log odds are clipped to this bound, so that no probability is exactly 0 or 1.
MAX_LOG_ODDS = 20.0
MAX_PASSES = 30
# A fit has converged when a step's estimated improvement in mean log loss is below this.
CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel(SavedModel):
    """Feature weights, intercept and mean label. All are ``None`` if the training set is empty."""

    weights: list[float] | None = None
    intercept: float | None = None
    mean_outcome: float | None = None

    def value(self) -> Column:
        """Return the linear predictor: the weighted sum of a row's features plus the intercept."""
        if self.weights is None:
            return lit(None).cast("double")
        return linear_combination(FEATURES, self.weights, self.intercept)


def forecast_direction(labelled: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Fit a logistic regression for ``went_up`` before the cutoff, and score bars on or after it.

    The model is saved and reloaded for scoring. Its log loss is logged along with that of a
    baseline that always predicts the base rate.
    """
    train_df, test_df = _split_train_test(labelled, cutoff)
    _fit_logistic(train_df, "went_up").save(labelled.sparkSession, model_path)
    model = LinearModel.load(labelled.sparkSession, model_path)
    probability = _sigmoid(model.value()).alias("probability")
    scored = test_df.select(*BAR_IDENTITY, "went_up", probability)
    losses = scored.agg(
        _log_loss(col("probability")), _log_loss(lit(model.mean_outcome))
    )
    log.info(
        "Log loss from %s on is %s; the base rate's is %s", cutoff, *losses.first()
    )
    return scored


def forecast_range(labelled: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Fit ``actual_range`` by least squares before the cutoff, and score bars on or after it.

    The model is saved and reloaded for scoring. Its RMSE is logged.
    """
    train_df, test_df = _split_train_test(labelled, cutoff)
    _fit_least_squares(train_df, "actual_range").save(labelled.sparkSession, model_path)
    predicted = clip(
        LinearModel.load(labelled.sparkSession, model_path).value(), 0.0, np.inf
    )
    scored = test_df.select(
        *BAR_IDENTITY, "actual_range", predicted.alias("predicted_range")
    )
    rmse = sqrt(avg((col("predicted_range") - col("actual_range")) ** 2))
    log.info(
        "Root mean squared error from %s on is %s", cutoff, *scored.agg(rmse).first()
    )
    return scored


def next_return_models(
    bars: DataFrame, min_samples: int = 60, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of the next bar's return on three indicators, for every ticker.

    Each ticker is reduced to its covariances, and the normal equations are solved by Cramer's rule.
    """
    inputs = {
        "rsi": col("rsi_14d") / 100,
        "roc": col("roc_12d") / 100,
        "cmf": col("cmf_20d"),
    }
    target = percent_change(col("_next_close"), col("close_price"))

    def build_samples(series: Series) -> DataFrame:
        with_next_close = series.add({"_next_close": Shift("close_price", -1)})
        enriched = add_indicators(
            with_next_close, "rsi_14d", "roc_12d", "cmf_20d"
        ).frame
        return enriched.withColumns(inputs).select(
            "ticker", *inputs, target.alias("target")
        )

    count = F.count("*")
    stats = (
        per_clean_series(select_core_columns(bars), build_samples)
        .dropna()
        .groupBy("ticker")
        .agg(
            count.alias("sample_count"),
            (var_pop("target") * count).alias("spread"),
            *(avg(name).alias(name) for name in [*inputs, "target"]),
            *(
                (covar_pop(x, y) * count + penalty * (x == y)).alias(f"{x}_{y}")
                for x in inputs
                for y in [*inputs, "target"]
            ),
        )
        .where(col("sample_count") >= min_samples)
    )
    *matrix, rhs = ([col(f"{x}_{y}") for x in inputs] for y in [*inputs, "target"])
    weight_exprs = {
        f"{name}_weight": _determinant(*matrix[:index], rhs, *matrix[index + 1 :])
        / _determinant(*matrix)
        for index, name in enumerate(inputs)
    }
    weights = [col(name) for name in weight_exprs]
    sse = col("spread") - _dot(weights, rhs) - penalty * _dot(weights, weights)
    return stats.withColumns(weight_exprs).select(
        "ticker",
        "sample_count",
        (col("target") - _dot(weights, [col(name) for name in inputs])).alias(
            "intercept"
        ),
        *weights,
        sqrt(greatest(sse, lit(0.0)) / col("sample_count")).alias("rmse"),
    )


def _split_train_test(labelled: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose label was known before the cutoff, and those dated on or after it."""
    return (
        labelled.where(to_date("known_at") < cutoff),
        labelled.where(to_date("trading_date") >= cutoff),
    )


def _fit_logistic(train_df: DataFrame, label: str) -> LinearModel:
    """Fit by Newton's method, which for few features takes far fewer scans than gradient descent."""
    count, base_rate = train_df.agg(F.count("*"), avg(label)).first()
    if not count:
        return LinearModel()
    if base_rate in (0, 1):
        return LinearModel(
            [0.0] * len(FEATURES), (2 * base_rate - 1) * MAX_LOG_ODDS, base_rate
        )

    inputs = [*map(col, FEATURES), lit(1.0)]
    prob = col("chance")
    upper = np.triu_indices(len(inputs))
    gradient_agg = array(*(F.sum((col(label) - prob) * x) for x in inputs))
    hessian_agg = array(
        *(F.sum(col("spread") * inputs[i] * inputs[j]) for i, j in zip(*upper))
    )
    coefficients = np.append(
        np.zeros(len(FEATURES)), np.log(base_rate / (1 - base_rate))
    )
    for _ in range(MAX_PASSES):
        log_odds = linear_combination(FEATURES, coefficients[:-1], coefficients[-1])
        scored = train_df.withColumn("chance", _sigmoid(log_odds))
        hessian = np.zeros((len(inputs), len(inputs)))
        gradient, hessian[upper] = (
            scored.withColumn("spread", prob * (1 - prob))
            .agg(gradient_agg, hessian_agg)
            .first()
        )
        step = np.linalg.lstsq(hessian + np.triu(hessian, 1).T, gradient, rcond=1e-12)[
            0
        ]
        coefficients += step
        if step @ gradient / count < CONVERGENCE_TOLERANCE:
            return LinearModel(coefficients[:-1].tolist(), coefficients[-1], base_rate)
    raise RuntimeError(
        f"The logistic regression did not settle within {MAX_PASSES} passes"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def _fit_least_squares(train_df: DataFrame, label: str) -> LinearModel:
    moments = Moments.of(train_df, [*FEATURES, label])
    if not moments.count:
        return LinearModel()
    scale, (*means, mean_outcome) = moments.scale[:-1], moments.mean
    rhs = moments.covariance[:-1, -1] * scale
    weights = (
        np.linalg.lstsq(moments.correlation[:-1, :-1], rhs, rcond=1e-12)[0] * scale
    )
    return LinearModel(weights.tolist(), mean_outcome - weights @ means, mean_outcome)


def _log_loss(probability: Column) -> Column:
    went_up = col("went_up")
    return -avg(F.log(went_up * probability + (1 - went_up) * (1 - probability)))


def _dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return total(x * y for x, y in zip(left, right))


def _determinant(
    a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
) -> Column:
    cross = [
        b[1] * c[2] - b[2] * c[1],
        b[2] * c[0] - b[0] * c[2],
        b[0] * c[1] - b[1] * c[0],
    ]
    return _dot(a, cross)
