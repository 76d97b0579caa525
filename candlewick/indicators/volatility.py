"""Volatility indicators. Window sizes are in rows, not days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, lit, stddev_pop, try_divide, when

from candlewick.functions.prices import true_range
from candlewick.indicators.history import History, check_row_counts
from candlewick.operators.steps import (
    ExponentialAverage,
    Rolling,
    RunningMax,
    RunningSum,
    Shift,
)


def bollinger(
    past: History, close: Column, *, window: int = 20, deviations: float = 2
) -> dict[str, Column]:
    """Bollinger bands: the close's SMA plus or minus ``deviations`` population standard deviations.

    ``width`` is the distance between the bands as a percentage of the SMA. ``percent_b`` is the
    close's position between them, from 0 at the lower band to 1 at the upper band.
    """
    check_row_counts(window=window)
    middle, stddev = past.take_all(
        Rolling(avg, close, window), Rolling(stddev_pop, close, window, complete=False)
    )
    offset = float(deviations) * stddev
    upper, lower = middle + offset, middle - offset
    return {
        "middle": middle,
        "upper": upper,
        "lower": lower,
        "width": try_divide(100 * (upper - lower), middle),
        "percent_b": try_divide(close - lower, upper - lower),
    }


def atr(
    past: History, high: Column, low: Column, close: Column, *, window: int = 14
) -> dict[str, Column]:
    """Average true range: Wilder's smoothing, seeded with the mean of the first ``window`` ranges.

    The seed ignores null ranges. Any later null range makes the rest of the series null.
    """
    check_row_counts(window=window)
    bar_range = true_range(high, low, past.take(Shift(close)))
    valid_count, last_null_position = past.take_all(
        RunningSum(bar_range.isNotNull().cast("long")),
        RunningMax(when(bar_range.isNull(), past.position).otherwise(0)),
    )
    seed_alpha = try_divide(lit(1.0), valid_count)
    alpha = when(past.position <= window, seed_alpha).otherwise(1 / window)
    smoothed_range = past.take(ExponentialAverage(bar_range, alpha))
    is_valid = (last_null_position <= window) & (valid_count > past.position - window)
    return {"atr": when((past.position >= window) & is_valid, smoothed_range)}
