"""Detect technical analysis signals in each ticker's clean bars."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from candlewick.functions.numbers import NOISE_TOLERANCE, exceeds, percent_change
from candlewick.functions.prices import classify_rsi
from candlewick.indicators.calculation import Calculation
from candlewick.indicators.catalogue import select_default_entries
from candlewick.indicators.enrich import add_indicators
from candlewick.operators.bars import (
    BAR_IDENTITY,
    select_core_columns,
    per_clean_series,
)
from candlewick.operators.steps import POSITION, Rolling, RunningLast, Shift
from candlewick.operators.whole_series import Series

# Standard oversold and overbought thresholds for the stochastic oscillator.
STOCHASTIC_OVERSOLD = 20
STOCHASTIC_OVERBOUGHT = 80

PREVIOUS_CLOSE = "_previous_close"
PREVIOUS_HISTOGRAM = "_previous_histogram"


def find_overbought_oversold_bars(bars: DataFrame) -> DataFrame:
    """Return bars where RSI, the stochastic and Bollinger bands agree on overbought or oversold."""
    close = col("close_price")
    stochastic = col("stochk_14d")
    side = col("side")
    upper, lower = col("bbh_20d"), col("bbl_20d")
    is_overbought = exceeds(stochastic, STOCHASTIC_OVERBOUGHT) & exceeds(close, upper)
    is_oversold = exceeds(STOCHASTIC_OVERSOLD, stochastic) & exceeds(lower, close)
    band = when((side == "overbought") & is_overbought, upper).when(
        (side == "oversold") & is_oversold, lower
    )

    def compute(series: Series) -> DataFrame:
        enriched_df = add_indicators(
            series, "rsi_14d", "stochk_14d", "bbh_20d", "bbl_20d"
        ).frame
        return (
            enriched_df.withColumn("side", classify_rsi(col("rsi_14d")))
            .select(
                *BAR_IDENTITY, side, close, "rsi_14d", stochastic, band.alias("band")
            )
            .where(col("band").isNotNull())
        )

    return per_clean_series(select_core_columns(bars), compute)


def with_macd_histograms(series: Series) -> Series:
    """Add the MACD histogram, ``PREVIOUS_CLOSE`` and ``PREVIOUS_HISTOGRAM`` columns.

    The previous histogram is computed as the MACD of the lagged closes, because lagging the
    histogram itself would need a second shuffle.
    """
    (current_entry,) = select_default_entries("macdh_12_26_9")
    lagged_entry = replace(
        current_entry,
        inputs=[PREVIOUS_CLOSE],
        outputs={"histogram": PREVIOUS_HISTOGRAM},
    )
    series = series.add({PREVIOUS_CLOSE: Shift("close_price")})
    return Calculation(
        [current_entry, lagged_entry], series.frame.schema, strict=True
    ).add_to(series)


def mark_crossovers(series: Series) -> Series:
    """Set ``direction`` where the MACD histogram changes sign. Values near zero have no sign."""
    histogram = col("macdh_12_26_9")
    sign = when(exceeds(histogram, 0), "bullish").when(exceeds(0, histogram), "bearish")
    return series.add(
        {"_sign_before": RunningLast(sign, inclusive=False)},
        {"direction": when(sign != col("_sign_before"), sign)},
    )


def find_macd_crossovers(bars: DataFrame) -> DataFrame:
    """Return MACD signal line crossovers, with the number of bars since the previous crossover.

    Most bars clearly keep the histogram's sign, so they are filtered out before the next shuffle.
    """
    position = col(POSITION)
    is_crossover = col("direction").isNotNull()
    previous_crossover = RunningLast(when(is_crossover, position), inclusive=False)
    value_columns = ("close_price", "macdh_12_26_9")
    histogram = col("macdh_12_26_9")
    # Use twice the sign tolerance, since the two calculations may round differently.
    has_same_sign = exceeds(
        col(PREVIOUS_HISTOGRAM) * signum(histogram), NOISE_TOLERANCE
    ).eqNullSafe(True)

    def compute(series: Series) -> DataFrame:
        marked = mark_crossovers(
            with_macd_histograms(series).where((histogram != 0) & ~has_same_sign)
        )
        df = marked.add({"_before": previous_crossover}).frame
        distance = (position - col("_before")).alias("bars_since_previous")
        return df.where(is_crossover).select(
            *BAR_IDENTITY, "direction", *value_columns, distance
        )

    return per_clean_series(select_core_columns(bars), compute)


def find_extreme_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Return contiguous overbought or oversold runs, with length, extreme RSI and price change."""
    side = col("side")
    next_key, current_key = (
        struct(side, (col(POSITION) + offset).alias("at")) for offset in (1, 0)
    )
    is_episode_start = ~current_key.eqNullSafe(col("_awaited"))
    first_close = min_by("close_price", POSITION)
    last_close = max_by("close_price", POSITION)
    extreme_rsi = when(side == "overbought", F.max("rsi_14d")).otherwise(
        F.min("rsi_14d")
    )

    def compute(series: Series) -> DataFrame:
        enriched = add_indicators(series.add({"_next": Shift(POSITION, -1)}), "rsi_14d")
        extreme_bars = enriched.add({"side": classify_rsi(col("rsi_14d"))}).where(
            side.isNotNull()
        )
        labelled = extreme_bars.add(
            {"_awaited": RunningLast(next_key, inclusive=False)},
            {"start_date": RunningLast(when(is_episode_start, col("trading_date")))},
        )
        by_episode = labelled.frame.groupBy("ticker", "start_date", "side")
        return by_episode.agg(
            F.max("trading_date").alias("end_date"),
            count("*").alias("bar_count"),
            extreme_rsi.alias("extreme_rsi"),
            percent_change(last_close, first_close).alias("move_pct"),
            bool_or(isnull("_next")).alias("ongoing"),
        )

    metric_columns = ("bar_count", "extreme_rsi", "move_pct", "ongoing")
    episodes_df = per_clean_series(select_core_columns(bars), compute)
    return episodes_df.select(
        "ticker", "start_date", "end_date", "side", *metric_columns
    )


def find_squeeze_breakouts(
    bars: DataFrame, squeeze_rows: int = 120, recent_rows: int = 10
) -> DataFrame:
    """Return closes that cross outside the Bollinger bands within ``recent_rows`` bars of a squeeze.

    A squeeze is a bar with the narrowest band width of the last ``squeeze_rows`` bars.
    """
    close = col("close_price")
    width = col("bbw_20d")
    direction = col("direction")
    is_above = exceeds(close, col("bbh_20d"))
    is_below = exceeds(col("bbl_20d"), close)
    details = struct(
        col("trading_date").alias("squeeze_date"), width.alias("squeeze_width")
    )
    squeeze = when(~exceeds(width, col("_narrowest")), details)
    is_new_breakout = direction.isNotNull() & ~direction.eqNullSafe(col("_before"))

    def compute(series: Series) -> DataFrame:
        marked = add_indicators(series, "bbh_20d", "bbl_20d", "bbw_20d").add(
            {"direction": when(is_above, "up").when(is_below, "down")},
            {
                "_narrowest": Rolling(F.min, width, squeeze_rows),
                "_before": Shift(direction),
            },
            {"_squeeze": squeeze},
            {
                "_recent": Rolling(
                    F.max, "_squeeze", recent_rows, back=1, complete=False
                )
            },
        )
        breakouts_df = marked.frame.where(is_new_breakout & col("_recent").isNotNull())
        return breakouts_df.select(*BAR_IDENTITY, direction, close, "_recent.*")

    return per_clean_series(select_core_columns(bars), compute)


def find_obv_divergences(bars: DataFrame, pivot_rows: int = 5) -> DataFrame:
    """Return divergences between price and on-balance volume (OBV).

    A higher peak on lower OBV is bearish, and a lower trough on higher OBV is bullish. A peak or
    trough is a close strictly above or below the ``pivot_rows`` closes on either side, so it is
    only confirmed that many bars later, at ``confirmed_at``.
    """
    close, obv = col("close_price"), col("obv")
    pivot_windows = {
        "_high_before": Rolling(F.max, close, pivot_rows, back=1),
        "_low_before": Rolling(F.min, close, pivot_rows, back=1),
        "_high_after": Rolling(F.max, close, pivot_rows, back=-pivot_rows),
        "_low_after": Rolling(F.min, close, pivot_rows, back=-pivot_rows),
        "confirmed_at": Shift("trading_date", -pivot_rows),
    }
    is_peak = (close > col("_high_before")) & (close > col("_high_after"))
    is_trough = (close < col("_low_before")) & (close < col("_low_after"))
    bar = struct("bar_id", close, obv)
    previous_pivots = {
        "_peak": RunningLast(when(is_peak, bar), inclusive=False),
        "_trough": RunningLast(when(is_trough, bar), inclusive=False),
    }
    previous_peak = col("_peak")
    previous_trough = col("_trough")
    is_bearish = (
        is_peak & (close > previous_peak["close_price"]) & (obv < previous_peak["obv"])
    )
    is_bullish = (
        is_trough
        & (close < previous_trough["close_price"])
        & (obv > previous_trough["obv"])
    )

    def compute(series: Series) -> DataFrame:
        df = add_indicators(series, "obv").add(pivot_windows, previous_pivots).frame
        return df.where(is_bearish | is_bullish).select(
            *BAR_IDENTITY,
            when(is_bearish, "bearish").otherwise("bullish").alias("direction"),
            close,
            obv,
            when(is_bearish, previous_peak)
            .otherwise(previous_trough)["bar_id"]
            .alias("previous_bar_id"),
            "confirmed_at",
        )

    return per_clean_series(select_core_columns(bars), compute)
