"""Fit the exponential smoothing weight that best predicts each ticker's next true range.

Candidate weights come from a fixed log-spaced grid. Changing the log weight by ``d`` filters the
forecast errors with a gain of at most ``d``, so at a distance ``d`` from the best weight the error
is higher by about ``2 * d**2`` at most. With 120 weights from 0.01 to 1, that is below 0.08
percent. The grid search evaluates all weights in one pass and cannot get stuck in a local optimum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from candlewick.functions.prices import true_range
from candlewick.operators.averages import solve_linear_recurrence
from candlewick.operators.bars import select_core_columns, per_clean_series
from candlewick.operators.steps import POSITION, Rolling, Shift
from candlewick.operators.whole_series import Series

WEIGHT_GRID = np.geomspace(0.01, 1.0, 120)
ROW_BATCH_SIZE = 64

_FIT_SCHEMA = "ticker string, bar_count long, default_error double, weight double, fitted_error double"


def fit_range_smoothing(
    bars: DataFrame, window: int = 14, min_bars: int = 60
) -> DataFrame:
    """Return each ticker's best ``weight``, its error, and the error of the default ``1 / window``.

    The level is initialised to the mean of the first ``window`` true ranges. Errors are the RMSE of
    the one-step-ahead forecasts of the remaining true ranges.
    """
    weights = np.append(WEIGHT_GRID, 1 / window)
    bar_range = true_range(col("high_price"), col("low_price"), col("_previous_close"))
    seeded = when(col(POSITION) == window, col("_mean")).otherwise(bar_range)

    def summarize_blocks(series: Series) -> DataFrame:
        ranges = series.add(
            {"_previous_close": Shift("close_price")},
            {"_mean": Rolling(avg, bar_range, window)},
        )
        return (
            ranges.frame.where(col(POSITION) >= window)
            .select(*series.group, POSITION, seeded.alias("value"))
            .groupBy(*series.group)
            .applyInArrow(
                lambda block: _summarize_block(block, weights, window),
                "ticker string, last_position long, terms array<double>",
            )
        )

    return (
        per_clean_series(select_core_columns(bars), summarize_blocks)
        .groupBy("ticker")
        .applyInArrow(
            lambda blocks: _choose_weight(blocks, weights, window), _FIT_SCHEMA
        )
        .where(col("bar_count") >= max(min_bars, window + 1))
    )


def _summarize_block(block: pa.Table, weights: np.ndarray, window: int) -> pa.Table:
    """Summarize a block, for every weight, as a function of its unknown initial level ``s``.

    The final level is ``level + decay * s``, and the sum of squared errors is ``sse - 2 * cross * s
    + s**2 * decay_sq_sum``. The first block begins with the seed, so it does not depend on ``s``.
    """
    block = block.sort_by(POSITION)
    values = block["value"].to_numpy()[:, None]
    level, sse, cross, decay_sq_sum = np.zeros((4, len(weights)))
    decay = np.ones(len(weights))
    if block[POSITION][0].as_py() == window:
        level = level + values[0]
        decay = decay * 0
        values = values[1:]
    for start in range(0, len(values), ROW_BATCH_SIZE):
        batch = values[start : start + ROW_BATCH_SIZE]
        decay_factors = np.broadcast_to(1 - weights, (len(batch) + 1, len(weights)))
        levels = solve_linear_recurrence(
            decay_factors, np.vstack([level, weights * batch])
        )
        cumulative_decay = np.cumprod(np.vstack([decay, decay_factors[1:]]), axis=0)
        errors = batch - levels[:-1]
        sse += (errors**2).sum(axis=0)
        cross += (errors * cumulative_decay[:-1]).sum(axis=0)
        decay_sq_sum += (cumulative_decay[:-1] ** 2).sum(axis=0)
        level, decay = levels[-1], cumulative_decay[-1]
    terms = np.concatenate([level, decay, sse, cross, decay_sq_sum])
    return pa.table(
        {
            "ticker": block["ticker"][:1],
            "last_position": block[POSITION][-1:],
            "terms": [terms],
        }
    )


def _choose_weight(blocks: pa.Table, weights: np.ndarray, window: int) -> pa.Table:
    blocks = blocks.sort_by("last_position")
    initial_level, total_sse = np.zeros((2, len(weights)))
    for terms in blocks["terms"].to_numpy():
        level, decay, sse, cross, decay_sq_sum = terms.reshape(-1, len(weights))
        total_sse += sse - 2 * cross * initial_level + decay_sq_sum * initial_level**2
        initial_level = level + decay * initial_level
    bar_count = blocks["last_position"][-1].as_py()
    rmse = np.sqrt(np.maximum(total_sse, 0) / max(bar_count - window, 1))
    return pa.table(
        {
            "ticker": blocks["ticker"][:1],
            "bar_count": [bar_count],
            "default_error": [rmse[-1]],
            "weight": [weights[rmse.argmin()]],
            "fitted_error": [rmse.min()],
        }
    )
