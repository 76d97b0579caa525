"""Indicator tables over cleaned, adjusted or resampled bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from candlewick.functions.calendar import week_start
from candlewick.functions.numbers import is_positive, percent_change
from candlewick.indicators.catalogue import INDICATOR_COLUMNS
from candlewick.indicators.enrich import add_indicators
from candlewick.indicators.momentum import gain_and_loss, relative_strength_index
from candlewick.operators.as_of import join_as_of_day
from candlewick.operators.bars import (
    BAR_IDENTITY,
    to_daily_series,
    clean_bars,
    daily_closes,
    select_core_columns,
    filter_valid_rows,
    per_clean_series,
)
from candlewick.operators.lookup import join_lookup, semi_join
from candlewick.operators.resample import (
    BAR_METRICS,
    trade_checks,
    trades_to_bars,
    valid_trades,
    weekly_bars,
)
from candlewick.operators.series import per_series
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.steps import (
    POSITION,
    ExponentialAverage,
    RunningLast,
    RunningSum,
    Shift,
)
from candlewick.operators.versions import latest
from candlewick.operators.whole_series import Series

# Default indicators that depend on the full history, and the lookback in rows for the others.
CUMULATIVE_COLUMNS = (
    "rsi_14d",
    "macd_12_26",
    "macds_9d",
    "macdh_12_26_9",
    "obv",
    "adi",
    "atr_14d",
)
TAIL_ROWS = 20

# Relative strength is the price in basis points of the index.
RELATIVE_STRENGTH_SCALE = 10_000


def build_clean_features(
    bars: DataFrame, *columns: str, skew: SkewProfile | None = None
) -> DataFrame:
    """Clean the bars and add the requested default indicators, or all of them if none are given.

    Rejected rows are excluded from the indicator windows.
    """

    def compute_features(series: Series) -> DataFrame:
        enriched = add_indicators(series, *columns).frame
        return enriched.select(*bars.columns, *(columns or INDICATOR_COLUMNS))

    return per_clean_series(bars, compute_features, skew)


def build_latest_features(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest clean bar with its indicators and the length of its series."""

    def get_tail_rows(series: Series) -> DataFrame:
        with_lead = series.add({"_far_ahead": Shift("trading_date", -TAIL_ROWS)})
        enriched = add_indicators(with_lead, *CUMULATIVE_COLUMNS).frame
        return enriched.where(isnull("_far_ahead"))

    return build_screening_rows(
        per_clean_series(select_core_columns(bars), get_tail_rows)
    )


def build_screening_rows(tail_df: DataFrame) -> DataFrame:
    """Add the windowed indicators and return the last bar of each series.

    ``tail_df`` holds each series' last ``TAIL_ROWS`` rows with the cumulative indicators. The other
    indicators need no longer lookback, which avoids computing their windows over the full history.
    """
    windowed_columns = [
        name for name in INDICATOR_COLUMNS if name not in CUMULATIVE_COLUMNS
    ]
    series = Series.of(tail_df, ["ticker"], ["trading_date"]).add(
        {"_next": Shift("bar_id", -1)}
    )
    last_bars = add_indicators(series, *windowed_columns).frame.where(isnull("_next"))
    bar_count = col(POSITION).alias("bar_count")
    return last_bars.select(*BAR_IDENTITY, "close_price", bar_count, *INDICATOR_COLUMNS)


def build_trade_bar_features(
    trades: DataFrame, interval: str = "5 minutes"
) -> DataFrame:
    """Resample raw trades into bars and add all indicators. Series do not reset between days."""
    bar_start = col("trading_date").alias("bar_start")
    bars = trades_to_bars(valid_trades(trades), interval).select(
        "ticker", bar_start, *BAR_METRICS
    )
    return per_series(
        bars,
        ["ticker"],
        ["bar_start"],
        lambda series: add_indicators(series).frame.select(
            *bars.columns, *INDICATOR_COLUMNS
        ),
        skew=measure_skew(trades.select("ticker")),
    )


def build_weekly_features(bars: DataFrame) -> DataFrame:
    """Resample to weekly bars and add all indicators. Non-skewed tickers need only one shuffle."""

    def compute_features(df: DataFrame) -> DataFrame:
        weekly_series = Series.of(
            weekly_bars(clean_bars(df)), ["ticker"], ["week_start"]
        )
        return add_indicators(weekly_series).frame.drop(POSITION)

    input_df = bars.select(*select_core_columns(bars).columns, "open_price")
    non_skewed_df, skewed_df = measure_skew(bars.select("ticker")).split(input_df)
    result = compute_features(non_skewed_df.repartition("ticker"))
    return (
        result if skewed_df is None else result.unionByName(compute_features(skewed_df))
    )


def build_split_adjusted_features(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute indicators over split-adjusted prices and volumes.

    A bar's ``split_factor`` is the product of the ratios with an ex-date after its day. Only the
    latest announcement per ex-date is used, and one without a valid ratio cancels the split.
    """
    split_keys = ["ticker", "ex_date"]
    latest_splits = latest(splits.dropna(subset=split_keys), split_keys, ["split_id"])
    # A ticker has at most one split per day, so these lists are bounded by the number of days.
    split_histories = (
        latest_splits.where(is_positive(col("ratio")))
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("ex_date", "ratio"))).alias("_splits"))
    )
    later_splits = F.filter(
        "_splits", lambda split: split["ex_date"] > to_date("trading_date")
    )
    split_factor = aggregate(
        later_splits, lit(1.0), lambda acc, split: acc * split["ratio"]
    )
    with_split_factor = join_lookup(
        select_core_columns(bars), split_histories, ["ticker"]
    ).select(
        *select_core_columns(bars).columns,
        coalesce(split_factor, lit(1.0)).alias("split_factor"),
    )
    columns = ("rsi_14d", "roc_12d", "vwap_20d", "atr_14d")

    def compute_features(series: Series) -> DataFrame:
        price_columns = ("high_price", "low_price", "close_price")
        adjusted = {name: try_divide(name, "split_factor") for name in price_columns}
        adjusted["volume"] = col("volume") * col("split_factor")
        return add_indicators(series.add(adjusted), *columns).frame.select(
            *BAR_IDENTITY,
            "split_factor",
            col("close_price").alias("adj_close"),
            col("volume").alias("adj_volume"),
            *columns,
        )

    return per_clean_series(
        with_split_factor, compute_features, measure_skew(bars.select("ticker"))
    )


def compute_relative_strength(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Compute the ratio of each daily close to the index close as of that day, and its momentum.

    Days before the index's first valid close are dropped.
    """
    day = to_date("trading_date").alias("trade_day")
    valid_index_bars = index_bars.where(
        day.isNotNull() & is_positive(col("close_price"))
    )
    index_closes = valid_index_bars.groupBy(day).agg(
        max_by("close_price", struct("trading_date", "bar_id")).alias("index_close")
    )
    index_lookup = join_as_of_day(bars.select(day), index_closes).dropna()
    strength = RELATIVE_STRENGTH_SCALE * col("close_price") / col("index_close")
    ratios = join_lookup(
        daily_closes(bars), index_lookup, ["trade_day"], "inner"
    ).select("ticker", "trade_day", "index_close", strength.alias("close_price"))
    return add_indicators(to_daily_series(ratios), "roc_12d", "rsi_14d").frame.select(
        "ticker",
        "trade_day",
        "index_close",
        col("close_price").alias("strength"),
        col("roc_12d").alias("strength_roc"),
        col("rsi_14d").alias("strength_rsi"),
    )


def compute_daily_and_weekly_rsi(bars: DataFrame, window: int = 14) -> DataFrame:
    """Compute each day's RSI and the RSI of the last completed week, without look-ahead bias.

    The weekly averages are updated on the first day of each new week, using the previous close.
    Both timeframes are therefore computed in one pass over the daily closes, with no join.
    """
    close = col("close_price")
    week = week_start("trade_day")
    is_new_week = week != col("_previous_week")
    weekly_close = when(is_new_week, col("_previous_close"))
    weekly_weight = when(is_new_week, 1 / window)
    daily_gain, daily_loss = gain_and_loss(close - col("_previous_close"))
    weekly_gain, weekly_loss = gain_and_loss(weekly_close - col("_weekly_close_before"))
    series = to_daily_series(daily_closes(bars).drop("bar_id")).add(
        {"_previous_close": Shift(close), "_previous_week": Shift(week)},
        {
            "week_start": RunningLast(when(is_new_week, col("_previous_week"))),
            "_weeks": RunningSum(is_new_week.cast("long")),
            "_weekly_close_before": RunningLast(weekly_close, inclusive=False),
        },
        {
            "_daily_gains": ExponentialAverage(daily_gain, 1 / window),
            "_daily_losses": ExponentialAverage(daily_loss, 1 / window),
            "_weekly_gains": ExponentialAverage(weekly_gain, weekly_weight),
            "_weekly_losses": ExponentialAverage(weekly_loss, weekly_weight),
        },
    )
    daily_rsi = relative_strength_index(col("_daily_gains"), col("_daily_losses"))
    weekly_rsi = relative_strength_index(col("_weekly_gains"), col("_weekly_losses"))
    return series.frame.select(
        "ticker",
        "trade_day",
        when(col(POSITION) >= window, daily_rsi).alias("daily_rsi"),
        "week_start",
        when(col("_weeks") >= window, weekly_rsi).alias("weekly_rsi"),
    )


def asof_join_indicators(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each valid trade to the indicators of its ticker's latest clean bar from a prior day."""
    columns = ("rsi_14d", "vwap_20d", "atr_14d")
    join_keys = ["ticker", "trade_day"]
    trades_with_day = trades.withColumn("trade_day", to_date("traded_at"))
    trade_days = filter_valid_rows(trades_with_day, trade_checks()).select(*join_keys)
    matched_bars = semi_join(select_core_columns(bars), trade_days, ["ticker"])
    features = build_clean_features(matched_bars, *columns).select(
        *BAR_IDENTITY, *columns, to_date("trading_date").alias("trade_day")
    )
    end_of_day_features = latest(features, join_keys, ["trading_date"]).drop(
        "trading_date"
    )
    feature_lookup = join_as_of_day(
        trade_days, end_of_day_features, ["ticker"], same_day=False
    )
    vwap_gap = percent_change(col("price"), col("vwap_20d")).alias("vwap_gap_pct")
    return join_lookup(valid_trades(trades_with_day), feature_lookup, join_keys).select(
        "trade_id", "ticker", "traded_at", "price", "bar_id", *columns, vwap_gap
    )
