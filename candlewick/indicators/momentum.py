"""Momentum indicators. Window sizes are in rows, not days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, lit, try_divide, when

from candlewick.functions.numbers import finite_or_null
from candlewick.indicators.history import History, check_row_counts
from candlewick.operators.steps import (
    ExponentialAverage,
    Rolling,
    RunningMax,
    RunningSum,
    Shift,
)


def rsi(past: History, close: Column, *, window: int = 14) -> dict[str, Column]:
    """Relative strength index: smoothed gains relative to smoothed losses.

    Both averages are seeded with zero on the first row, and a null change is treated as zero.
    """
    check_row_counts(window=window)
    gain, loss = gain_and_loss(close - past.take(Shift(close)))
    avg_gain, avg_loss = past.take_all(
        ExponentialAverage(gain, 1 / window), ExponentialAverage(loss, 1 / window)
    )
    return {
        "rsi": when(
            past.position >= window, relative_strength_index(avg_gain, avg_loss)
        )
    }


def gain_and_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into gain and loss, both 0 if the change is null."""
    zero = lit(0.0)
    return greatest(change, zero), greatest(-change, zero)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute RSI (0 to 100) from the average gain and loss; 100 if the average loss is zero."""
    return when(avg_loss == 0, 100.0).otherwise(
        100 - 100 / (1 + try_divide(avg_gain, avg_loss))
    )


def stochastic(
    past: History,
    high: Column,
    low: Column,
    close: Column,
    *,
    window: int = 14,
    smoothing: int = 3,
) -> dict[str, Column]:
    """Stochastic oscillator: the close's position in the rolling range (%K) and its SMA (%D)."""
    check_row_counts(window=window, smoothing=smoothing)
    highest, lowest = past.take_all(
        Rolling(F.max, high, window), Rolling(F.min, low, window)
    )
    outputs = {"k": try_divide(100 * (close - lowest), highest - lowest)}
    if past.wants("d"):
        outputs["d"] = past.take(Rolling(avg, outputs["k"], smoothing))
    return outputs


def williams_r(
    past: History, high: Column, low: Column, close: Column, *, window: int = 14
) -> dict[str, Column]:
    """Williams %R: the close's distance below the rolling high, scaled from 0 to -100."""
    check_row_counts(window=window)
    highest, lowest = past.take_all(
        Rolling(F.max, high, window), Rolling(F.min, low, window)
    )
    return {"williams_r": try_divide(100 * (close - highest), highest - lowest)}


def macd(
    past: History, close: Column, *, fast: int = 12, slow: int = 26, signal: int = 9
) -> dict[str, Column]:
    """MACD: fast EMA minus slow EMA (line), its EMA (signal), and their difference (histogram).

    Each EMA is seeded with its first input and is null until it has a full span of observations. It
    is carried forward over null closes; the longer the gap, the higher the next close's weight.
    """
    check_row_counts(fast=fast, slow=slow, signal=signal)
    has_close = close.isNotNull()
    has_lagged_close = past.take(Shift(close, signal - 1)).isNotNull()
    count, lagged_count, last_valid_position = past.take_all(
        RunningSum(has_close.cast("long")),
        RunningSum(has_lagged_close.cast("long")),
        RunningMax(when(has_close, past.position), inclusive=False),
    )

    def build_close_ema(span: int) -> ExponentialAverage:
        alpha = 2 / (span + 1)
        decay = F.pow(1 - alpha, past.position - last_valid_position)
        return ExponentialAverage(close, coalesce(alpha / (decay + alpha), lit(1.0)))

    min_periods = max(fast, slow)
    ema_steps = [build_close_ema(fast), build_close_ema(slow)]
    if past.wants("signal", "histogram"):
        # The EMA is linear, so the signal line equals EMA(fast EMA) - EMA(slow EMA).
        alpha = when(has_close & (count == min_periods), 1.0).when(
            count >= min_periods, 2 / (signal + 1)
        )
        ema_steps += [ExponentialAverage(step, alpha) for step in ema_steps]
    fast_ema, slow_ema, *signal_emas = past.take_all(*ema_steps)

    outputs = {"line": when(count >= min_periods, fast_ema - slow_ema)}
    if signal_emas:
        fast_signal, slow_signal = signal_emas
        outputs["signal"] = when(lagged_count >= min_periods, fast_signal - slow_signal)
        outputs["histogram"] = outputs["line"] - outputs["signal"]
    return outputs


def roc(past: History, close: Column, *, window: int = 12) -> dict[str, Column]:
    """Rate of change: the percentage change in the close over ``window`` rows."""
    check_row_counts(window=window)
    lagged_close = past.take(Shift(close, window))
    return {
        "roc": finite_or_null(try_divide(100 * (close - lagged_close), lagged_close))
    }
