"""Market-wide statistics, computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from candlewick.functions.calendar import month_start

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Distinct counts use 2**14 registers, for a standard error below 1 percent.
SKETCH_BITS = 14


def estimate_column_quantiles(
    features: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each column. Every estimate is an actual value from that column."""
    quantiles = lit([percentile / 100 for percentile in percentiles])
    summaries = [
        struct(
            lit(name).alias("indicator_name"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in columns
    ]
    return (
        features.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(
            "indicator_name", "pct", "value_count", get("at", "place").alias("estimate")
        )
    )


def build_monthly_sketches(bars: DataFrame) -> DataFrame:
    """Aggregate bars by month into a row count, date range and HyperLogLog sketch of tickers."""
    # Hash the tickers first: sketches ignore empty strings, which are valid tickers here.
    return (
        bars.dropna(subset=["ticker", "trading_date"])
        .groupBy(month_start("trading_date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
            hll_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("tickers"),
        )
    )


def summarise_periods(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into a summary of each month, each year and ``'all'``."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    return (
        sketches.withColumn("period_name", explode(array(month, year, lit("all"))))
        .groupBy("period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )
