"""Custom indicators, registered through the same plugin API as user code."""

from __future__ import annotations

import math
import operator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from candlewick.indicators.catalogue import (
    Entry,
    select_default_entries,
    output_columns,
)
from candlewick.indicators.enrich import enrich, report_failures
from candlewick.indicators.history import History
from candlewick.indicators.registry import (
    register_class,
    register_formula,
    register_stateful,
)
from candlewick.jobs.incremental import IncrementalEnrichment
from candlewick.operators.bars import BAR_IDENTITY, BAR_VALUES
from candlewick.operators.steps import Rolling
from candlewick.plans.indicators import indicator_columns
from candlewick.scratch import new_folder, stage
from candlewick.sources.tables import read_table

# The price must breach the stop by more than this margin to reverse the trend.
REVERSAL_MARGIN = 1e-9

# Maps (day, exchange) to (volume, turnover), where turnover is the sum of price * volume.
Sessions = dict[tuple[int, str], tuple[int, float]]


def price_channel(
    past: History, high: Column, low: Column, *, window: int
) -> dict[str, Column]:
    """Compute the ``window``-bar high and low, ignoring nulls, and the bars since that high."""
    indexed_high = when(
        high.isNotNull(), struct(high.alias("price"), past.position.alias("at"))
    )
    rolling_high, rolling_low = past.take_all(
        Rolling(F.max, indexed_high, window, complete=False),
        Rolling(F.min, low, window, complete=False),
    )
    return {
        "high": rolling_high["price"],
        "low": rolling_low,
        "age": (past.position - rolling_high["at"]).cast("int"),
    }


def parabolic_sar(
    state: tuple | None,
    high: pd.Series,
    low: pd.Series,
    *,
    step: float,
    max_step: float,
) -> tuple[dict, tuple | None]:
    """Compute Wilder's parabolic SAR, an accelerating trailing stop that reverses when breached.

    Prices are multiplied by the trend sign so that uptrends and downtrends share the same logic.
    """
    stops = [None] * len(high)
    trends = [None] * len(high)
    for i, (bar_high, bar_low) in enumerate(zip(high.tolist(), low.tolist())):
        if math.isnan(bar_high) or math.isnan(bar_low):
            continue
        trend, stop, extreme, acceleration, prev_bars = state or (
            1,
            bar_low,
            bar_high,
            step,
            (),
        )
        if state:
            signed_high, signed_low = (
                (bar_high, bar_low) if trend == 1 else (-bar_low, -bar_high)
            )
            stop_bounds = (bar[1] if trend == 1 else -bar[0] for bar in prev_bars)
            stop = min(stop + acceleration * (extreme - stop), *stop_bounds)
            if stop - signed_low > REVERSAL_MARGIN:
                trend, stop, extreme, acceleration = (
                    -trend,
                    -max(extreme, signed_high),
                    -signed_low,
                    step,
                )
            elif signed_high > extreme:
                extreme = signed_high
                acceleration = min(acceleration + step, max_step)
        state = (
            trend,
            stop,
            extreme,
            acceleration,
            ((bar_high, bar_low), *prev_bars[:1]),
        )
        stops[i], trends[i] = trend * stop, trend
    return {"sar": stops, "trend": trends}, state


def running_total(total: int | None, amounts: pd.Series) -> tuple[dict, int]:
    """Compute an exact cumulative sum of integers, treating missing values as zero."""
    _, *totals = accumulate(amounts.fillna(0).tolist(), initial=total or 0)
    return {"total": list(map(_to_long_or_none, totals))}, totals[-1]


def session_vwap(
    sessions: Sessions | None,
    moment: pd.Series,
    exchange: pd.Series,
    high: pd.Series,
    low: pd.Series,
    close: pd.Series,
    volume: pd.Series,
) -> tuple[dict, Sessions]:
    """Compute cumulative volume and typical-price VWAP per (day, exchange) session.

    All sessions stay in state so that a late-arriving bar updates the one it belongs to. Bars with
    any missing input are skipped.
    """
    sessions = dict(sessions or {})
    volumes = [None] * len(close)
    vwaps = [None] * len(close)
    day = pd.Series(moment.to_numpy().astype("datetime64[D]").astype(np.int64))
    bars = pd.concat([day, exchange, (high + low + close) / 3, volume], axis=1)[
        moment.notna()
    ]
    bars = bars.dropna()
    columns = (values.tolist() for _, values in bars.items())
    for i, *session_key, typical_price, bar_volume in zip(bars.index, *columns):
        cum_volume, turnover = sessions.get(tuple(session_key), (0, 0.0))
        cum_volume, turnover = sessions[tuple(session_key)] = (
            cum_volume + bar_volume,
            turnover + bar_volume * typical_price,
        )
        volumes[i], vwaps[i] = _to_long_or_none(cum_volume), (
            turnover / cum_volume if cum_volume else None
        )
    return {"volume": volumes, "vwap": vwaps}, sessions


def merge_sessions(earlier: Sessions, later: Sessions) -> Sessions:
    """Merge two partial states, summing volume and turnover for sessions present in both."""
    common_keys = earlier.keys() & later.keys()
    totals = {
        key: tuple(map(operator.add, earlier[key], later[key])) for key in common_keys
    }
    return earlier | later | totals


class CloseMoves:
    """Close price change and logarithm. The logarithm raises on a non-positive close."""

    def __init__(self, close: pd.Series):
        self._close = close

    def change(self) -> pd.Series:
        """Return the difference from the previous close."""
        return self._close.diff()

    def logarithm(self) -> pd.Series:
        """Return the natural logarithm of the close."""
        if (self._close <= 0).any():
            raise ValueError("a close of zero or less has no logarithm")
        return np.log(self._close)


def custom_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bar price channel using a plugin built from Spark expressions."""
    register_formula("price_channel", price_channel)
    outputs = {"high": "channel_high", "low": "channel_low", "age": "bars_since_high"}
    entry = Entry("price_channel", ["high_price", "low_price"], outputs, {"window": 20})
    return indicator_columns(spark, folder, [entry])


def custom_stateful_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the parabolic SAR using a stateful Python plugin."""
    return indicator_columns(spark, folder, [_make_parabolic_sar_entry()])


def continue_stateful_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the parabolic SAR and total volume for the bar updates, resuming from saved state."""
    register_stateful(
        "running_total",
        running_total,
        "total long",
        merge=operator.add,
        exact_integers=True,
    )
    catalogue = [
        _make_parabolic_sar_entry(),
        Entry("running_total", ["volume"], {"total": "total_volume"}),
    ]
    enrichment = IncrementalEnrichment(
        spark, new_folder(spark, "incremental"), catalogue
    )
    enrichment.start(read_table(spark, folder, "price_bars"))
    appended_df = enrichment.extend(read_table(spark, folder, "bar_updates"))
    return appended_df.select(*BAR_IDENTITY, *output_columns(catalogue))


def custom_session_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a VWAP that resets daily per exchange, using a plugin with date and string inputs."""
    output_schema = "volume long, vwap double"
    register_stateful(
        "session_vwap", session_vwap, output_schema, merge_sessions, exact_integers=True
    )
    inputs = ["trading_date", "exchange_code", *BAR_VALUES]
    entry = Entry(
        "session_vwap", inputs, {"volume": "session_volume", "vwap": "session_vwap"}
    )
    return indicator_columns(spark, folder, [entry])


def failure_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Run valid indicators alongside one that raises for some tickers and one missing its input."""
    register_class(
        "close_moves", CloseMoves, "change double, logarithm double", lookback=1
    )
    catalogue = [
        *select_default_entries("roc_12d"),
        Entry(
            "close_moves",
            ["close_price"],
            {"change": "close_change", "logarithm": "log_close"},
        ),
        Entry("rsi", ["turnover"], {"rsi": "turnover_rsi"}, {"window": 14}),
        *select_default_entries("obv"),
    ]
    bars = read_table(spark, folder, "price_bars").select(
        *BAR_IDENTITY, "close_price", "volume"
    )
    enriched_df = stage(enrich(bars, catalogue, errors_column="errors"), "enriched")
    report_failures(enriched_df, "errors")
    return enriched_df.select(*BAR_IDENTITY, *output_columns(catalogue))


def _make_parabolic_sar_entry() -> Entry:
    register_stateful("parabolic_sar", parabolic_sar, "sar double, trend int")
    outputs = {"sar": "sar", "trend": "trend"}
    params = {"step": 0.02, "max_step": 0.2}
    return Entry("parabolic_sar", ["high_price", "low_price"], outputs, params)


def _to_long_or_none(number: int) -> int | None:
    return number if -(2**63) <= number < 2**63 else None
