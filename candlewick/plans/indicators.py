"""Compute the default indicators over raw bars, per ticker and in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.indicators.catalogue import (
    Catalogue,
    select_default_entries,
    output_columns,
)
from candlewick.indicators.enrich import enrich, enrich_by_date
from candlewick.operators.bars import BAR_IDENTITY, BAR_VALUES, select_core_columns
from candlewick.operators.skew import measure_skew
from candlewick.sources.tables import read_table


def indicator_columns(
    spark: SparkSession, folder: str, catalogue: Catalogue
) -> DataFrame:
    """Return each bar's identifying columns and catalogue outputs, reading only required columns."""
    bars = read_table(spark, folder, "price_bars")
    required_cols = {
        *BAR_IDENTITY,
        *(name for entry in catalogue for name in entry.inputs),
    }
    projected_bars = bars.select(
        *(name for name in bars.columns if name in required_cols)
    )
    return enrich(projected_bars, catalogue).select(
        *BAR_IDENTITY, *output_columns(catalogue)
    )


def enrich_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Return every price bar that has a ticker, enriched with all seventeen indicators."""
    return enrich(read_table(spark, folder, "price_bars"))


def enrich_in_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``enrich_by_ticker``, but split tickers with over 1,000 bars into blocks for small executors."""
    bars = read_table(spark, folder, "price_bars")
    return enrich(bars, skew=measure_skew(bars.select("ticker"), max_key_rows=1000))


def enrich_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all indicators in date order, so late-arriving bars are processed chronologically."""
    return enrich_by_date(
        select_core_columns(read_table(spark, folder, "price_bars"))
    ).drop(*BAR_VALUES)


def enrich_custom_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all indicators per futures contract, even where contracts share a ticker."""
    return enrich(read_table(spark, folder, "contract_bars"), key="contract_id")


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicator_columns(spark, folder, select_default_entries("rsi_14d"))


def stochastic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stochastic oscillator: 14-bar %K and its 3-bar moving average, %D."""
    return indicator_columns(
        spark, folder, select_default_entries("stochk_14d", "stochd_14d")
    )


def williams_r(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Williams %R, which measures how far the close is below the 14-bar high."""
    return indicator_columns(spark, folder, select_default_entries("wr_14d"))


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram with spans 12, 26 and 9."""
    entries = select_default_entries("macd_12_26", "macds_9d", "macdh_12_26_9")
    return indicator_columns(spark, folder, entries)


def roc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12-bar rate of change (ROC) of the close, as a percentage."""
    return indicator_columns(spark, folder, select_default_entries("roc_12d"))


def obv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative volume signed by the direction of the close."""
    return indicator_columns(spark, folder, select_default_entries("obv"))


def cmf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Chaikin money flow (CMF): money flow volume divided by volume over 20 bars."""
    return indicator_columns(spark, folder, select_default_entries("cmf_20d"))


def adi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the accumulation/distribution index (ADI): cumulative money flow volume."""
    return indicator_columns(spark, folder, select_default_entries("adi"))


def eom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ease of movement (EOM): the midpoint change weighted by range per unit of volume."""
    return indicator_columns(spark, folder, select_default_entries("eom_14d"))


def vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-bar volume-weighted average price (VWAP) from the typical price."""
    return indicator_columns(spark, folder, select_default_entries("vwap_20d"))


def bollinger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bollinger Bands (20-bar mean close, two standard deviations) and their width."""
    return indicator_columns(
        spark, folder, select_default_entries("bbh_20d", "bbl_20d", "bbw_20d")
    )


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar average true range (ATR)."""
    return indicator_columns(spark, folder, select_default_entries("atr_14d"))
