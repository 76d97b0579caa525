"""Validate and deduplicate raw bars into the clean bars and daily closes used by analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, to_date, when

from candlewick.functions.numbers import is_finite, is_positive
from candlewick.operators.series import per_series
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.versions import latest
from candlewick.operators.whole_series import Series

# Natural key of a bar, shared by all of its versions.
BAR_KEY = ("ticker", "trading_date")
# Columns that identify a source row in results.
BAR_IDENTITY = ("bar_id", "ticker", "trading_date")
# Input columns of the default indicators.
BAR_VALUES = ("high_price", "low_price", "close_price", "volume")


def has_ticker() -> Column:
    """True where the ticker is neither null nor empty. Tickers are never trimmed or case-folded."""
    return col("ticker").isNotNull() & (col("ticker") != "")


def bar_checks() -> dict[str, Column]:
    """Return the conditions a valid bar must meet, keyed by failure reason, in check order."""
    high, low, close, volume = (col(name) for name in BAR_VALUES)
    return {
        "no_ticker": has_ticker(),
        "no_date": col("trading_date").isNotNull(),
        "missing_value": (
            is_finite(high)
            & is_finite(low)
            & is_finite(close)
            & is_finite(volume.cast("double"))
        ),
        "bad_price": (low > 0) & (low <= close) & (close <= high),
        "bad_volume": volume >= 0,
    }


def close_checks() -> dict[str, Column]:
    """Return the conditions a bar must meet when only its close price is needed."""
    return {
        "no_ticker": has_ticker(),
        "no_date": col("trading_date").isNotNull(),
        "bad_price": is_positive(col("close_price")),
    }


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    failures = (
        when(condition, None).otherwise(reason) for reason, condition in checks.items()
    )
    return coalesce(*failures)


def filter_valid_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return the rows that pass every check, using plain filters to allow predicate pushdown."""
    for condition in checks.values():
        df = df.where(condition)
    return df


def filter_invalid_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return the rows that fail a check, with the first failure reason in ``verdict``."""
    return df.withColumn("verdict", first_failed_check(checks)).where(
        col("verdict").isNotNull()
    )


def newest_versions(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the version with the highest ``bar_id``."""
    return latest(bars, BAR_KEY, ["bar_id"])


def clean_bars(bars: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar, even if a later invalid version exists."""
    return newest_versions(filter_valid_rows(bars, bar_checks()))


def per_clean_series(
    bars: DataFrame,
    compute: Callable[[Series], DataFrame],
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Apply ``compute`` to each ticker's clean bars by date, deduplicating in the same shuffle."""
    valid_bars = filter_valid_rows(bars, bar_checks())
    return per_series(
        valid_bars,
        ["ticker"],
        ["trading_date"],
        compute,
        prepare=newest_versions,
        skew=skew,
    )


def select_core_columns(bars: DataFrame) -> DataFrame:
    """Select only the bar identifier columns and the indicator input columns."""
    return bars.select(*BAR_IDENTITY, *BAR_VALUES)


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid close for each ticker and calendar day (``trade_day``).

    The result is partitioned by ticker, so downstream series need no further shuffle. Only skewed
    tickers, with too many bars for one task, are reduced to daily rows before that repartition.
    """
    closes = filter_valid_rows(bars, close_checks()).select(
        *BAR_IDENTITY, "close_price", to_date("trading_date").alias("trade_day")
    )
    latest_per_day = partial(
        latest, keys=["ticker", "trade_day"], order=["trading_date", "bar_id"]
    )
    skew = measure_skew(bars.select("ticker"))
    df, skewed_df = skew.split(closes)
    if skewed_df is not None:
        df = df.unionByName(latest_per_day(skewed_df))
    return latest_per_day(skew.deal(df, ["ticker"])).drop("trading_date")


def to_daily_series(daily_df: DataFrame) -> Series:
    """Build series from one row per ticker and day. At this grain each series fits in one task."""
    return Series.of(daily_df, ["ticker"], ["trade_day"])


def current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each ticker."""
    return latest(listings.where(col("ticker").isNotNull()), ["ticker"], ["listing_id"])
