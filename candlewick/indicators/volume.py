"""Volume indicators. Window sizes are in rows, not days."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide, when

from candlewick.functions.numbers import finite_or_null
from candlewick.functions.prices import close_location
from candlewick.indicators.history import History, check_row_counts
from candlewick.operators.steps import Rolling, RunningSum, Shift, ShiftedSum

# Conventional scale factor for ease of movement: volume is measured in hundreds of millions.
EASE_OF_MOVEMENT_SCALE = 100_000_000

# Spark recomputes a sliding sum for every row, so windows longer than this are summed in segments.
MAX_DIRECT_SUM_ROWS = 48
MAX_SEGMENTS = 8


def obv(past: History, close: Column, volume: Column) -> dict[str, Column]:
    """On-balance volume: cumulative volume, subtracted when the close falls and added otherwise.

    Integer volumes produce an exact integer result, or null on 64-bit overflow.
    """
    integer_volume = past.as_integer(volume)
    amount = volume if integer_volume is None else integer_volume.cast("decimal(38, 0)")
    is_lower_close = close < past.take(Shift(close))
    balance = past.take(RunningSum(when(is_lower_close, -amount).otherwise(amount)))
    if integer_volume is not None:
        balance = past.take(balance.try_cast("long"))
    return {"obv": when(volume.isNotNull(), balance)}


def cmf(
    past: History,
    high: Column,
    low: Column,
    close: Column,
    volume: Column,
    *,
    window: int = 20,
) -> dict[str, Column]:
    """Chaikin money flow: rolling money-flow volume divided by rolling volume."""
    check_row_counts(window=window)
    return {
        "cmf": _volume_weighted_average(
            past, close_location(high, low, close), volume, window
        )
    }


def adi(
    past: History, high: Column, low: Column, close: Column, volume: Column
) -> dict[str, Column]:
    """Accumulation/distribution index: cumulative money-flow volume."""
    money_flow = past.take(RunningSum(close_location(high, low, close) * volume))
    return {"adi": when(volume.isNotNull(), money_flow)}


def eom(
    past: History, high: Column, low: Column, volume: Column, *, window: int = 14
) -> dict[str, Column]:
    """Ease of movement: the change in midpoint, weighted by range per unit of volume.

    ``eom`` is the per-bar value. Only ``smoothed``, its moving average, uses the window.
    """
    check_row_counts(window=window)
    previous_high, previous_low = past.take_all(Shift(high), Shift(low))
    change = (high - previous_high) + (low - previous_low)
    raw_eom = finite_or_null(
        try_divide(change * (high - low), 2 * volume) * EASE_OF_MOVEMENT_SCALE
    )
    outputs = {"eom": raw_eom}
    if past.wants("smoothed"):
        outputs["smoothed"] = past.take(Rolling(avg, raw_eom, window))
    return outputs


def vwap(
    past: History,
    high: Column,
    low: Column,
    close: Column,
    volume: Column,
    *,
    window: int = 20,
) -> dict[str, Column]:
    """Rolling volume-weighted average of the typical price. It does not reset between sessions."""
    check_row_counts(window=window)
    return {
        "vwap": _volume_weighted_average(past, (high + low + close) / 3, volume, window)
    }


def _volume_weighted_average(
    past: History, value: Column, volume: Column, window: int
) -> Column:
    weighted = value * volume

    def build_sums(num_rows: int) -> list[Rolling]:
        return [
            Rolling(F.sum, weighted, num_rows),
            Rolling(F.sum, volume, num_rows, complete=False),
        ]

    if window <= MAX_DIRECT_SUM_ROWS:
        return try_divide(*past.take_all(*build_sums(window)))
    segment_size = max(math.isqrt(window), window // MAX_SEGMENTS)
    remainder = window % segment_size
    partial_sums = past.take_all(
        *build_sums(segment_size), *(build_sums(remainder) if remainder else ())
    )
    totals = past.take_all(
        *(
            ShiftedSum(part, range(remainder, window, segment_size))
            for part in partial_sums[:2]
        )
    )
    if remainder:
        totals = [
            total + remainder_sum
            for total, remainder_sum in zip(totals, partial_sums[2:])
        ]
    return try_divide(*totals)
