"""Single-pass pairwise correlations between columns that have nulls in different rows.

Each task computes partial centred sums for every column pair, and Spark merges the partials.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, sqrt, try_divide, when

from candlewick.frames import create_report_frame

# Statistics over rows where both columns are non-null: count, means, centred products, min and max.
_PAIR_STATS = ("rows", "x", "y", "xx", "yy", "xy", "low_x", "low_y", "high_x", "high_y")


def pair_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for each column pair, indexed ``a <= b``, where both are non-null.

    Returns the ``rows`` count, the first column's ``mean``, the centred sums of products ``xx``,
    ``yy`` and ``xy``, and whether both columns ``vary``. Pairs with no complete rows are omitted.
    """
    values = array(*(col(name).cast("double") for name in columns)).alias("values")
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _PAIR_STATS)
    partials = df.select(values).mapInArrow(_summarize_pairs, schema)

    window = Window.partitionBy("a", "b")
    count = col("rows")
    means = {
        side: F.sum(count * col(side)).over(window) / F.sum(count).over(window)
        for side in "xy"
    }
    deviations = {side: col(side) - mean for side, mean in means.items()}
    pooled_sums = [
        F.sum(col(left + right) + count * col(left) * col(right)).alias(left + right)
        for left, right in ("xx", "yy", "xy")
    ]
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    return (
        partials.withColumns({"mean": means["x"], **deviations})
        .groupBy("a", "b", "mean")
        .agg(
            F.sum(count).cast("long").alias("rows"),
            *pooled_sums,
            both_vary.alias("vary"),
        )
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each pair's Pearson correlation; null if a column is constant on the complete rows."""
    pairs = create_report_frame(
        df.sparkSession,
        [first + second for first, second in combinations(enumerate(columns), 2)],
        "a int, indicator_a string, b int, indicator_b string",
    )
    correlation = when(col("vary"), try_divide("xy", sqrt("xx") * sqrt("yy")))
    return pairs.join(pair_sums(df, columns), ["a", "b"], "left").select(
        "indicator_a",
        "indicator_b",
        coalesce("rows", lit(0)).alias("pair_count"),
        correlation.alias("correlation"),
    )


class _PairSums:
    """Accumulator whose entry ``[i, j]`` summarizes column ``i`` where ``j`` is also non-null."""

    def __init__(self, width: int):
        self.rows, self.mean, self.squares, self.products = np.zeros((4, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        """Accumulate rows that share the same null mask (Chan, Golub and LeVeque, 1979)."""
        non_null = ~np.isnan(values[0])
        values = values[:, non_null]
        pairs = np.ix_(non_null, non_null)
        mean = values.mean(axis=0)
        products = (values - mean).T @ (values - mean)
        delta = mean[:, None] - self.mean[pairs]
        weight = len(values) / (self.rows[pairs] + len(values))
        self.squares[pairs] += (
            np.diag(products)[:, None] + delta**2 * weight * self.rows[pairs]
        )
        self.products[pairs] += products + delta * delta.T * weight * self.rows[pairs]
        self.mean[pairs] += delta * weight
        self.rows[pairs] += len(values)
        self.low[pairs] = np.minimum(self.low[pairs], values.min(axis=0)[:, None])
        self.high[pairs] = np.maximum(self.high[pairs], values.max(axis=0)[:, None])

    def as_batch(self) -> pa.RecordBatch:
        """Return one row of statistics for each column pair with at least one complete row."""
        a, b = np.nonzero(np.triu(self.rows))
        stats = [
            self.rows,
            self.mean,
            self.mean.T,
            self.squares,
            self.squares.T,
            self.products,
        ]
        stats += [self.low, self.low.T, self.high, self.high.T]
        columns = {name: matrix[a, b] for name, matrix in zip(_PAIR_STATS, stats)}
        return pa.record_batch({"a": np.int32(a), "b": np.int32(b), **columns})


def _summarize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        values = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        sums = sums or _PairSums(values.shape[1])
        masks = np.packbits(np.isnan(values), axis=1)
        unique_masks, mask_ids = np.unique(
            masks.view(f"S{masks.shape[1]}"), return_inverse=True
        )
        for mask_id in range(len(unique_masks)):
            sums.add(values[mask_ids.ravel() == mask_id])
    if sums:
        yield sums.as_batch()
