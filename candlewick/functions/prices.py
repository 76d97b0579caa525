"""Per-bar expressions shared by several indicators and screens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, try_divide, when

from candlewick.functions.numbers import exceeds

# Standard oversold and overbought thresholds for RSI.
RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """Return the bar's range including any gap from the previous close, ignoring null terms."""
    return greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )


def close_location(high: Column, low: Column, close: Column) -> Column:
    """Return the close location value, from -1 at the low to 1 at the high, or 0 if undefined."""
    return coalesce(try_divide((close - low) - (high - close), high - low), lit(0.0))


def classify_rsi(rsi: Column) -> Column:
    """Classify RSI as ``'overbought'`` or ``'oversold'``, or return null if it is neither."""
    overbought = when(exceeds(rsi, RSI_OVERBOUGHT), "overbought")
    return overbought.when(exceeds(RSI_OVERSOLD, rsi), "oversold")
