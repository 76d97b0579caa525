"""Enrich bars using custom indicator catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.indicators.catalogue import Entry, select_default_entries
from candlewick.jobs.stored_catalogue import run_stored_catalogue
from candlewick.operators.bars import BAR_IDENTITY, BAR_VALUES
from candlewick.plans.indicators import indicator_columns
from candlewick.plans.workspace import new_database
from candlewick.sources.tables import read_table

HIGH, LOW, CLOSE, VOLUME = BAR_VALUES

SHORT_TERM = (
    Entry("rsi", ["open_price"], {"rsi": "rsi_open_5"}, {"window": 5}),
    Entry(
        "macd",
        [CLOSE],
        {"histogram": "macd_hist_5_35_5"},
        {"fast": 5, "slow": 35, "signal": 5},
    ),
    Entry(
        "bollinger",
        [CLOSE],
        {"upper": "band_high_10", "lower": "band_low_10"},
        {"window": 10, "deviations": 1.5},
    ),
    Entry(
        "stochastic",
        [HIGH, LOW, CLOSE],
        {"d": "stoch_d_5_4"},
        {"window": 5, "smoothing": 4},
    ),
)

CHAINED = (
    *select_default_entries("rsi_14d"),
    Entry("roc", ["rsi_14d"], {"roc": "rsi_roc_12"}, {"window": 12}),
    *select_default_entries("obv"),
    Entry("macd", ["obv"], {"line": "obv_macd"}, {"fast": 12, "slow": 26, "signal": 9}),
    Entry("vwap", BAR_VALUES, {"vwap": CLOSE}, {"window": 20}),
    Entry("roc", [CLOSE], {"roc": "vwap_roc_12"}, {"window": 12}),
)

WARMUPS = (
    Entry("eom", [HIGH, LOW, VOLUME], {"eom": "eom_30"}, {"window": 30}),
    Entry("bollinger", [CLOSE], {"upper": "band_int"}, {"window": 3, "deviations": 5}),
    Entry(
        "bollinger", [CLOSE], {"upper": "band_float"}, {"window": 3, "deviations": 5.0}
    ),
    *select_default_entries("adi"),
)


def enrich_custom_config(spark: SparkSession, folder: str) -> DataFrame:
    """Compute short-term indicators with custom inputs, parameters, outputs and column names."""
    return indicator_columns(spark, folder, SHORT_TERM)


def enrich_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators from other indicators, including a close price overwritten with VWAP."""
    return indicator_columns(spark, folder, CHAINED).select(
        *BAR_IDENTITY, CLOSE, "rsi_14d", "rsi_roc_12", "obv", "obv_macd", "vwap_roc_12"
    )


def warmup_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators with their warm-up rows masked.

    An entry's warm-up period is set by its largest integer parameter, even if that is not a window.
    """
    return indicator_columns(spark, folder, WARMUPS)


def enrich_from_spec_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catalogue stored in ``indicator_specs`` and summarize results by entry and ticker."""
    bars, specs = (
        read_table(spark, folder, name) for name in ("price_bars", "indicator_specs")
    )
    return run_stored_catalogue(bars, specs, new_database(spark))
