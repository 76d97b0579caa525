"""Indicators over adjusted, resampled and joined series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.analysis import features
from candlewick.sources.tables import read_table


def latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Build the screening table: the latest clean bar for each ticker, with all indicators."""
    return features.build_latest_features(read_table(spark, folder, "price_bars"))


def split_adjusted_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators on split-adjusted history so that splits do not appear as price drops."""
    bars, splits = (
        read_table(spark, folder, name) for name in ("price_bars", "stock_splits")
    )
    return features.build_split_adjusted_features(bars, splits)


def enrich_trades_as_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate raw trades into five-minute bars and add all indicators."""
    return features.build_trade_bar_features(read_table(spark, folder, "trade_ticks"))


def enrich_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to weekly bars and add all indicators."""
    return features.build_weekly_features(read_table(spark, folder, "price_bars"))


def relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of each daily close to the market index, and the momentum of that ratio."""
    bars, index_bars = (
        read_table(spark, folder, name) for name in ("price_bars", "index_bars")
    )
    return features.compute_relative_strength(bars, index_bars)


def weekly_rsi_on_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily RSI alongside the weekly RSI of the last completed week."""
    return features.compute_daily_and_weekly_rsi(
        read_table(spark, folder, "price_bars")
    )


def trades_with_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each valid trade to the indicators available before the start of its day."""
    trades, bars = (
        read_table(spark, folder, name) for name in ("trade_ticks", "price_bars")
    )
    return features.asof_join_indicators(trades, bars)
