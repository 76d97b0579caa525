"""Principal component analysis and Mahalanobis anomaly detection on pattern features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candlewick.frames import create_report_frame
from candlewick.functions.numbers import total
from candlewick.models.moments import Moments, linear_combination
from candlewick.models.patterns import FEATURES
from candlewick.models.saved import SavedModel
from candlewick.operators.bars import BAR_IDENTITY

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.458
# A correlation matrix with an eigenvalue below this is treated as singular.
SINGULARITY_TOLERANCE = 1e-12


def principal_components(patterns: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the loadings of the top principal components, or no rows if a feature is constant.

    Each component is a unit eigenvector of the correlation matrix, with its sign chosen so that
    the entry of largest magnitude is positive.
    """
    moments, rows = Moments.of(patterns, FEATURES), []
    if moments.scale.all():
        variances, vectors = np.linalg.eigh(moments.correlation)
        for component in range(1, num_components + 1):
            vector, variance_share = vectors[:, -component], variances[
                -component
            ] / len(FEATURES)
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            rows += [
                (component, *loading, variance_share)
                for loading in zip(FEATURES, loadings)
            ]
    schema = "component int, feature string, loading double, variance_share double"
    return create_report_frame(patterns.sparkSession, rows, schema)


@dataclass(frozen=True)
class AnomalyModel(SavedModel):
    """Anomaly detector that scores bars against the mean and covariance of all patterns."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, patterns: DataFrame) -> AnomalyModel:
        """Estimate the mean and covariance from all patterns, including outliers."""
        moments = Moments.of(patterns, FEATURES)
        return cls(moments.mean.tolist(), moments.covariance.tolist())

    def score(self, patterns: DataFrame) -> DataFrame:
        """Score each bar by squared Mahalanobis distance; null if the covariance is singular."""
        moments = Moments(0, np.array(self.mean), np.array(self.covariance))
        variances, vectors = np.linalg.eigh(moments.correlation)
        score = lit(None).cast("double")
        if variances[0] > SINGULARITY_TOLERANCE:
            whitening = (vectors / np.sqrt(variances)).T * moments.scale
            score = total(
                linear_combination(FEATURES, axis, -axis @ moments.mean) ** 2
                for axis in whitening
            )
        scored = patterns.select(*BAR_IDENTITY, score.alias("score"))
        return scored.withColumn("unusual", col("score") > ANOMALY_THRESHOLD)
