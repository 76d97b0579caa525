"""Single-pass means and covariances, and linear combinations of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlewick.functions.names import quote_column
from candlewick.operators.correlations import pair_sums


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute moments of non-null columns. A constant column has exactly zero covariances."""
        count = 0
        mean = np.zeros(len(columns))
        covariance = np.zeros((len(columns), len(columns)))
        for pair in pair_sums(df, columns).collect():
            count, mean[pair.a] = pair.rows, pair.mean
            covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = (
                pair.vary * pair.xy / count
            )
        return cls(count, mean, covariance)

    @property
    def scale(self) -> np.ndarray:
        """Each column's scaling factor: its inverse standard deviation, or 0 if it is constant."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with zeros for constant columns."""
        return self.covariance * np.outer(self.scale, self.scale)


def linear_combination(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the columns plus the intercept."""
    pairs = zip(columns, weights, strict=True)
    terms = [f"{quote_column(name)} * {weight:.17e}" for name, weight in pairs]
    return expr(" + ".join([*terms, f"{intercept:.17e}"]))
