"""Backtests of simple indicator-based trading rules, excluding transaction costs."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    isnull,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from candlewick.analysis.signals import (
    PREVIOUS_CLOSE,
    PREVIOUS_HISTOGRAM,
    mark_crossovers,
    with_macd_histograms,
)
from candlewick.functions.calendar import quarter_start
from candlewick.functions.numbers import NOISE_TOLERANCE, exceeds, percent_change
from candlewick.indicators.enrich import add_indicators
from candlewick.indicators.momentum import gain_and_loss, relative_strength_index
from candlewick.operators.bars import (
    to_daily_series,
    daily_closes,
    select_core_columns,
    per_clean_series,
)
from candlewick.operators.series import per_series
from candlewick.operators.steps import (
    POSITION,
    ExponentialAverage,
    FoldStep,
    RunningLast,
    RunningMax,
    RunningSum,
    Shift,
)
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage

# Round scores to this many decimals before comparing, so floating-point noise cannot break ties.
SCORE_DECIMALS = 9


def backtest_oversold_signals(
    bars: DataFrame,
    windows: Sequence[int] = range(5, 31),
    thresholds: Sequence[int] = (20, 25, 30, 35),
    horizon: int = 5,
) -> DataFrame:
    """Compute market-wide forward returns after RSI crosses below each threshold, per window.

    All windows are computed in one pass. The averages run up to the previous day and are advanced
    one step by a column expression, so each row has both days' RSI without another shuffle.
    """
    close = col("close_price")
    prev_close = col("_previous")
    period = col("window_rows")
    prev_gain, prev_loss = gain_and_loss(prev_close - col("_before_previous"))
    averages = {}
    for window in windows:
        averages[f"_gains_{window}"] = ExponentialAverage(prev_gain, 1 / window)
        averages[f"_losses_{window}"] = ExponentialAverage(prev_loss, 1 / window)
    shifts = {
        "_previous": Shift(close),
        "_before_previous": Shift(close, 2),
        "_later": Shift(close, -horizon),
    }
    daily_df = (
        to_daily_series(daily_closes(bars).drop("bar_id")).add(shifts, averages).frame
    )

    stack_args = ", ".join(
        f"{window}, _gains_{window}, _losses_{window}" for window in windows
    )
    by_window = expr(f"stack({len(windows)}, {stack_args})").alias(
        "window_rows", "gains", "losses"
    )
    gain, loss = gain_and_loss(close - prev_close)
    prev_rsi = relative_strength_index(col("gains"), col("losses"))
    rsi = relative_strength_index(
        (period - 1) * col("gains") + gain, (period - 1) * col("losses") + loss
    )
    threshold = explode(lit(list(thresholds))).alias("threshold")
    # An RSI below this cutoff is below the threshold when both are rounded to six decimals.
    cutoff = col("threshold") - NOISE_TOLERANCE / 2
    signals = (
        daily_df.where(col("_later").isNotNull() & (close <= prev_close))
        .select(POSITION, close, prev_close, "_later", by_window)
        .where(col(POSITION) > period)
        .withColumns({"before": prev_rsi, "after": rsi})
        .where(col("after") < max(thresholds))
        .select("*", threshold)
        .where((col("before") >= cutoff) & (col("after") < cutoff))
    )
    forward_return = percent_change(col("_later"), close)
    results = signals.groupBy("window_rows", "threshold").agg(
        count("*").alias("signal_count"),
        avg(forward_return).alias("mean_return"),
        avg((forward_return > 0).cast("double")).alias("hit_rate"),
    )
    windows_df = bars.sparkSession.range(1).select(
        explode(lit(list(windows))).alias("window_rows")
    )
    param_grid = windows_df.select("window_rows", threshold)
    return param_grid.join(results, param_grid.columns, "left").fillna(
        {"signal_count": 0}
    )


def backtest_macd_histogram(bars: DataFrame) -> DataFrame:
    """Compute per-ticker growth and drawdown from holding only after positive MACD histogram days.

    Days not held do not affect equity, so they are filtered out before the shuffle, except for each
    ticker's first and last day.
    """
    close = col("close_price")
    position = col(POSITION)
    log_equity = col("_log_equity")
    is_held = exceeds(col(PREVIOUS_HISTOGRAM), 0)
    log_return = when(is_held, log(close / col(PREVIOUS_CLOSE))).otherwise(0.0)
    last_held = RunningMax(when(is_held, position), inclusive=False)
    daily_series = to_daily_series(daily_closes(bars).drop("bar_id")).add(
        {"_next": Shift(POSITION, -1)}
    )
    filtered = with_macd_histograms(daily_series).where(
        is_held | (position == 1) | isnull("_next")
    )
    series = filtered.add(
        {"_log_equity": RunningSum(log_return), "_last_held": last_held},
        {"_log_peak": RunningMax(log_equity)},
    )
    return series.frame.groupBy("ticker").agg(
        F.max(position).alias("day_count"),
        count_if(is_held).alias("held_days"),
        count_if(is_held & ~col("_last_held").eqNullSafe(position - 1)).alias(
            "entry_count"
        ),
        exp(max_by(log_equity, POSITION)).alias("rule_growth"),
        (max_by(close, POSITION) / min_by(close, POSITION)).alias("hold_growth"),
        (1 - exp(F.min(log_equity - col("_log_peak")))).alias("max_drawdown"),
    )


def tune_momentum_window(
    bars: DataFrame, windows: Sequence[int] = (5, 12, 20, 60)
) -> DataFrame:
    """Select each ticker's best momentum window on one quarter and evaluate it on the next.

    The strategy holds the ticker for a day if the previous close was above the close ``window``
    rows before it. A window's score is the resulting log return.
    """
    close = col("close_price")
    prev_close = col("_close_0")
    windows = sorted(set(windows))
    shifts = {f"_close_{window}": Shift(close, window + 1) for window in [0, *windows]}
    log_returns = [
        when(prev_close > col(f"_close_{window}"), log(close / prev_close)).otherwise(
            0.0
        )
        for window in windows
    ]
    daily_df = to_daily_series(daily_closes(bars)).add(shifts).frame
    quarterly_df = daily_df.groupBy(
        "ticker", quarter_start("trade_day").alias("quarter_start")
    ).agg(array(*map(F.sum, log_returns)).alias("scores"))
    rounded_scores = transform("scores", lambda score: F.round(score, SCORE_DECIMALS))
    train_test = Series.of(quarterly_df, ["ticker"], ["quarter_start"]).add(
        {"_trained_on": Shift("quarter_start"), "_trained": Shift(rounded_scores)}
    )
    best_index = array_position("_trained", array_max("_trained")).cast("int")
    return train_test.frame.where(
        add_months("_trained_on", 3) == col("quarter_start")
    ).select(
        "ticker",
        "quarter_start",
        element_at(lit(windows), best_index).alias("best_window"),
        array_max("_trained").alias("train_score"),
        element_at("scores", best_index).alias("test_score"),
    )


def find_trailing_stop_exits(bars: DataFrame, atr_multiplier: float = 3.0) -> DataFrame:
    """Find the trailing stop exit bar for every bullish MACD crossover.

    The stop is the running maximum of ``close - atr_multiplier * ATR`` since the entry. An older
    entry never has a lower stop than a newer one, so entries exit in FIFO order. A single scan can
    therefore record the latest entry stopped out on each bar; older open entries exit with it.
    """
    close = col("close_price")
    position = col(POSITION)
    is_entry = col("direction").eqNullSafe("bullish")
    level = close - atr_multiplier * col("atr_14d")
    stop_step = FoldStep(
        _update_trailing_stops,
        [position, is_entry, close, level],
        "stopped_through long",
    )
    stopped_through = col("_stops.stopped_through")

    def find_events(series: Series) -> DataFrame:
        with_crossovers = mark_crossovers(
            add_indicators(series, "macdh_12_26_9", "atr_14d")
        )
        with_stops = with_crossovers.add({"_stops": stop_step})
        event = posexplode(array(stopped_through, when(is_entry, position))).alias(
            "buys", "entry"
        )
        bar = struct("bar_id", "trading_date", close, position.alias("place")).alias(
            "bar"
        )
        return with_stops.frame.select("ticker", bar, event).where(
            col("entry").isNotNull()
        )

    def match_exits(series: Series) -> DataFrame:
        with_exits = series.add(
            {"exit": RunningLast(when(col("buys") == 0, col("bar")))}
        ).frame
        return with_exits.where(col("buys") == 1).select(
            col("bar.bar_id").alias("entry_bar_id"),
            "ticker",
            col("bar.trading_date").alias("entry_date"),
            col("exit.bar_id").alias("exit_bar_id"),
            col("exit.trading_date").alias("exit_date"),
            (col("exit.place") - col("bar.place")).alias("bars_held"),
            percent_change(col("exit.close_price"), col("bar.close_price")).alias(
                "return_pct"
            ),
        )

    events = stage(per_clean_series(select_core_columns(bars), find_events), "stops")
    events_with_age = events.withColumn("age", -col("entry"))
    return per_series(events_with_age, ["ticker"], ["age", "buys"], match_exits)


def _update_trailing_stops(
    state: tuple | None,
    position: pd.Series,
    is_entry: pd.Series,
    close: pd.Series,
    level: pd.Series,
) -> tuple[dict, tuple]:
    """Update the trailing stops and record the latest entry stopped out on each bar.

    ``state`` holds the distinct open stop levels in descending order, each with its latest entry.
    """
    stops, stopped_through = deque(state or ()), []
    columns = (position.tolist(), is_entry.tolist(), close.tolist(), level.tolist())
    for row_number, is_entry_bar, price, stop_level in zip(*columns):
        stopped_entry = None
        while stops and stops[0][0] - price > NOISE_TOLERANCE:
            stopped_entry = stops.popleft()[1]
        stopped_through.append(stopped_entry)
        latest_entry = row_number if is_entry_bar else None
        while stops and stops[-1][0] <= stop_level:
            merged_entry = stops.pop()[1]
            latest_entry = latest_entry or merged_entry
        if latest_entry:
            stops.append((stop_level, latest_entry))
    return {"stopped_through": stopped_through}, tuple(stops)
