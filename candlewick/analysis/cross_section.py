"""Cross-sectional comparisons of tickers, based on their daily closes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    row_number,
    stddev_pop,
    to_date,
    try_divide,
    when,
)

from candlewick.functions.numbers import exceeds, percent_change, varies
from candlewick.functions.prices import classify_rsi
from candlewick.indicators.enrich import add_indicators
from candlewick.operators.bars import to_daily_series, current_listings, daily_closes
from candlewick.operators.ranks import mean_rank, median_by_rank, rank_within
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.steps import Shift

# Round values to this many decimals before comparing, so floating-point noise cannot break ties.
DECIMALS = 6


def get_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tickers by 12-day rate of change for each day.

    Spark applies the limit on ``place`` in every task before the shuffle, so no task has to sort
    a full day of rows.
    """
    roc_df = add_indicators(
        to_daily_series(daily_closes(bars)), "roc_12d"
    ).frame.dropna(subset=["roc_12d"])
    rank_window = Window.partitionBy("trade_day").orderBy(
        _round_for_comparison("roc_12d").desc(), "bar_id"
    )
    return (
        roc_df.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("trade_day", "place", "ticker", "close_price", "roc_12d")
    )


def compute_daily_scores(bars: DataFrame) -> DataFrame:
    """Compute each ticker's RSI percentile and rate-of-change z-score within each day."""
    enriched = add_indicators(
        to_daily_series(daily_closes(bars)), "rsi_14d", "roc_12d"
    ).frame
    population = enriched.select(
        "ticker",
        "trade_day",
        _round_for_comparison("rsi_14d").alias("rsi"),
        _round_for_comparison("roc_12d").alias("roc"),
    ).where(col("rsi_14d").isNotNull() & col("roc_12d").isNotNull())
    aggregates = {
        "ticker_count": count("*"),
        "mean": avg("roc"),
        "deviation": stddev_pop("roc"),
        "least": F.min("roc"),
        "greatest": F.max("roc"),
    }
    ranked = rank_within(
        population,
        ["trade_day"],
        {"rank": "rsi"},
        aggregates,
        _estimate_daily_skew(bars),
    )
    z_score = try_divide(col("roc") - col("mean"), "deviation")
    return ranked.select(
        "ticker",
        "trade_day",
        "ticker_count",
        ((mean_rank("rank") - 0.5) / col("ticker_count")).alias("rsi_percentile"),
        when(col("least") < col("greatest"), z_score).alias("roc_zscore"),
    )


def compute_sector_breadth(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute overbought, oversold and rising ticker counts and median RSI per sector and day."""
    sectors = current_listings(listings.select("listing_id", "ticker", "sector"))
    closes = (
        daily_closes(bars).join(sectors, "ticker", "left").fillna({"sector": "unknown"})
    )
    series = to_daily_series(
        closes.select("ticker", "trade_day", "close_price", "sector")
    )
    group_keys = ["sector", "trade_day"]
    enriched = add_indicators(series, "rsi_14d", "macdh_12_26_9").frame.select(
        *group_keys, "rsi_14d", exceeds(col("macdh_12_26_9"), 0).alias("rising")
    )
    aggregates = {"rated": count("rsi_14d")}
    ranked = rank_within(
        enriched,
        group_keys,
        {"rank": "rsi_14d"},
        aggregates,
        _estimate_daily_skew(bars),
    )
    rsi_zone = classify_rsi(col("rsi_14d"))
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("ticker_count"),
        count_if(rsi_zone == "overbought").alias("overbought_count"),
        count_if(rsi_zone == "oversold").alias("oversold_count"),
        count_if("rising").alias("rising_count"),
        median_by_rank("rsi_14d", "rank", "rated").alias("median_rsi"),
    )


def compute_rank_ic(
    bars: DataFrame,
    indicators: Sequence[str] = ("rsi_14d", "roc_12d", "bbw_20d"),
    horizon: int = 5,
    min_tickers: int = 3,
) -> DataFrame:
    """Compute each indicator's daily Spearman correlation with ``horizon``-day forward returns."""
    series = to_daily_series(daily_closes(bars)).add(
        {"_later": Shift("close_price", -horizon)}
    )
    forward_return = _round_for_comparison(
        percent_change(col("_later"), col("close_price"))
    )
    with_future_close = add_indicators(series, *indicators).frame.where(
        col("_later").isNotNull()
    )
    unpivoted = (
        with_future_close.select(
            "trade_day", forward_return.alias("outcome"), *indicators
        )
        .unpivot(
            ["trade_day", "outcome"], list(indicators), "indicator_name", "reading"
        )
        .where(col("reading").isNotNull())
        .withColumn("reading", _round_for_comparison("reading"))
    )
    group_keys = ["trade_day", "indicator_name"]
    rank_columns = {"by_reading": "reading", "by_outcome": "outcome"}
    ranked = rank_within(
        unpivoted, group_keys, rank_columns, skew=_estimate_daily_skew(bars)
    )
    x = mean_rank("by_reading")
    y = mean_rank("by_outcome")
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        ranked.groupBy(*group_keys)
        .agg(
            count("*").alias("ticker_count"),
            when(varies(x) & varies(y), correlation).alias("rank_correlation"),
        )
        .where(col("ticker_count") >= min_tickers)
    )


def _round_for_comparison(value: Column | str) -> Column:
    return F.round(value, DECIMALS)


def _estimate_daily_skew(bars: DataFrame) -> SkewProfile:
    """Estimate skew from raw bars per day, an upper bound that is far cheaper than ticker counts."""
    return measure_skew(
        bars.select(to_date("trading_date").alias("trade_day")).dropna()
    )
