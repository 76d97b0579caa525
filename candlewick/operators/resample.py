"""Aggregate trades into bars and downsample bars. Empty intervals produce no bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    window,
)

from candlewick.functions.calendar import week_start
from candlewick.functions.numbers import finite_or_null, is_positive
from candlewick.operators.bars import BAR_KEY, has_ticker, filter_valid_rows

BAR_METRICS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "trade_count",
)


def trade_checks() -> dict[str, Column]:
    """Return the conditions a valid trade must meet, keyed by failure reason, in evaluation order."""
    return {
        "no_ticker": has_ticker(),
        "no_time": col("traded_at").isNotNull(),
        "bad_price": is_positive(col("price")),
        "bad_quantity": col("quantity") > 0,
    }


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades, deduplicated. Redelivered trades are assumed to be exact duplicates."""
    return filter_valid_rows(trades, trade_checks()).distinct()


def trades_to_bars(
    trades: DataFrame, length: str, slide: str | None = None
) -> DataFrame:
    """Aggregate valid trades into one bar per ticker and time window, such as ``"5 minutes"``.

    If ``slide`` is set, overlapping windows start at that interval. In addition to ``BAR_METRICS``,
    each bar has ``turnover``, ``first_trade`` and ``last_trade``, so it can be merged later.
    """
    trade_order = struct("traded_at", "trade_id")
    single_trade_bars = trades.select(
        "ticker",
        window("traded_at", length, slide or length)["start"].alias("trading_date"),
        *(
            col("price").alias(f"{prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ),
        col("quantity").alias("volume"),
        lit(1).alias("trade_count"),
        (col("price") * col("quantity")).alias("turnover"),
        trade_order.alias("first_trade"),
        trade_order.alias("last_trade"),
    )
    return combine_bars(single_trade_bars)


def combine_bars(partial_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial bars built from disjoint trades in the same interval, adding ``extra_aggs``."""
    return partial_bars.groupBy(*BAR_KEY).agg(
        min_by("open_price", "first_trade").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "last_trade").alias("close_price"),
        *(try_sum(name).alias(name) for name in ("volume", "trade_count", "turnover")),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *extra_aggs,
    )


def weekly_bars(clean_bars: DataFrame) -> DataFrame:
    """Resample clean bars to one bar per ticker and week (Monday to Sunday)."""
    return clean_bars.groupBy(
        "ticker", week_start("trading_date").alias("week_start")
    ).agg(
        min_by(finite_or_null(col("open_price")), "trading_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "trading_date").alias("close_price"),
        try_sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )
