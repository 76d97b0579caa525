"""Queries that detect trading signals in price bars and backtest rules based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.analysis import backtests, signals
from candlewick.sources.tables import read_table


def overbought_oversold_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars where RSI, the stochastic and the bands agree on overbought or oversold."""
    return signals.find_overbought_oversold_bars(
        read_table(spark, folder, "price_bars")
    )


def macd_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find bars where the MACD line crosses its signal line."""
    return signals.find_macd_crossovers(read_table(spark, folder, "price_bars"))


def rsi_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of overbought or oversold bars, with their length, RSI extreme and price change."""
    return signals.find_extreme_rsi_episodes(read_table(spark, folder, "price_bars"))


def squeeze_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes that break out of the Bollinger bands shortly after a squeeze."""
    return signals.find_squeeze_breakouts(read_table(spark, folder, "price_bars"))


def obv_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Find price peaks and troughs that on-balance volume does not confirm."""
    return signals.find_obv_divergences(read_table(spark, folder, "price_bars"))


def rsi_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest five-day returns after oversold signals across 26 RSI windows and 4 thresholds."""
    return backtests.backtest_oversold_signals(read_table(spark, folder, "price_bars"))


def macd_rule_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest holding each ticker only while its MACD histogram is positive."""
    return backtests.backtest_macd_histogram(read_table(spark, folder, "price_bars"))


def atr_stop_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 3x ATR trailing-stop exit for each trade entered on a bullish crossover."""
    return backtests.find_trailing_stop_exits(read_table(spark, folder, "price_bars"))


def walk_forward_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each ticker's momentum window on one quarter and evaluate it on the next."""
    return backtests.tune_momentum_window(read_table(spark, folder, "price_bars"))
