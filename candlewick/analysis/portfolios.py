"""Backtest an indicator across the market by sorting tickers into monthly quantile portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, expr, product, struct, when

from candlewick.functions.calendar import month_start
from candlewick.functions.numbers import DECIMALS, percent_change
from candlewick.operators.lookup import semi_join
from candlewick.operators.ranks import rank_within
from candlewick.operators.steps import Shift
from candlewick.operators.versions import latest
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage


def build_monthly_portfolios(
    features: DataFrame, signal: str, price: str = "close_price", count: int = 5
) -> DataFrame:
    """Rank tickers by ``signal`` at each month end and hold ``count`` portfolios the next month.

    Returns one row per ``month_start`` and ``portfolio`` (1 holds the lowest signals), with the
    ``member_count``, the members' mean ``return_pct``, the ``turnover`` (fraction of new members)
    and the cumulative ``growth`` of one unit invested at the start. A member with no bars in the
    month has a return of zero, and months with no bars at all are excluded.
    """
    month = month_start("trading_date").alias("month")
    bars_df = features.select("ticker", month, "trading_date", "bar_id", signal, price)
    rank_key = when(
        col(signal).isNotNull(), struct(F.round(signal, DECIMALS), "bar_id")
    )
    month_end_df = latest(bars_df, ["ticker", "month"], ["trading_date"])
    month_end_df = stage(
        month_end_df.select("ticker", "month", price, rank_key.alias("merit")), "months"
    )

    ranked_df = rank_within(
        month_end_df, ["month"], {"rank": "merit"}, {"rivals": F.count("merit")}
    )
    assigned_df = ranked_df.withColumns(
        {
            "portfolio": expr(f"int({count:d} * (rank.first - 1) div rivals + 1)"),
            "month_start": add_months("month", 1),
        }
    )
    shifts = {
        "before": Shift(struct("month_start", "portfolio")),
        "after": Shift(struct("month", price), -1),
    }
    members_df = Series.of(assigned_df, ["ticker"], ["month"]).add(shifts).frame
    is_retained = expr(
        "before.month_start = month and before.portfolio = portfolio"
    ).eqNullSafe(True)
    forward_return = percent_change(col("after")[price], col(price))
    monthly_return = when(
        col("after.month") == col("month_start"), forward_return
    ).otherwise(0.0)
    portfolios = members_df.dropna(subset="portfolio").groupBy(
        "month_start", "portfolio"
    )
    portfolios = portfolios.agg(
        F.count("*").alias("member_count"),
        avg(monthly_return).alias("return_pct"),
        avg((~is_retained).cast("double")).alias("turnover"),
    )
    trading_months_df = month_end_df.select(col("month").alias("month_start"))
    returns_df = semi_join(portfolios, trading_months_df, ["month_start"])
    cumulative_window = Window.partitionBy("portfolio").orderBy("month_start")
    return returns_df.withColumn(
        "growth", product(1 + col("return_pct") / 100).over(cumulative_window)
    )
