"""Compute exact ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, rank, struct, when

from candlewick.operators.lookup import join_lookup
from candlewick.operators.series import per_series
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.steps import RunningSum
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    aggregates: Mapping[str, Column] | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add within-group ranks and group-level aggregates to every row.

    Each rank is a struct of the ``first`` and ``last`` 1-based positions of the rows tied on that
    value. Null values are excluded and get a null rank. Groups that fit in one task are ranked with
    a window function. Larger groups are ranked with a blockwise running sum of their value counts.

    Args:
        df: Input DataFrame. Key columns must not contain nulls.
        keys: Grouping columns.
        ranks: Maps each output rank column to the column to rank by, ascending.
        aggregates: Maps each output column to an aggregate expression over the whole group.
        skew: Group size profile. It may be measured on any DataFrame and any subset of the keys,
            provided there are at least as many rows per group.
    """
    aggregates = aggregates or {}
    skew = skew or measure_skew(df.select(*keys))
    light_df, heavy_df = skew.split(
        df if skew.heavy_hashes is None else stage(df, "ranked")
    )
    result = _rank_by_window(light_df, keys, ranks, aggregates)
    return (
        result
        if heavy_df is None
        else result.unionByName(_rank_by_counts(heavy_df, keys, ranks, aggregates))
    )


def mean_rank(rank_col: str) -> Column:
    """Return the average rank of tied values."""
    return (col(rank_col)["first"] + col(rank_col)["last"]) / 2


def median_by_rank(value_col: str, rank_col: str, count_col: str) -> Column:
    """Return a constant-memory aggregate for the exact median; null if the group has no values."""
    doubled_rank = 2 * col(rank_col)["last"]
    count = col(count_col)
    lower = F.min(when(doubled_rank >= count, col(value_col)))
    upper = F.min(when(doubled_rank > count, col(value_col)))
    return (lower + upper) / 2


def _rank_by_window(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    for rank_col, value_col in ranks.items():
        rank_window = group_window.orderBy(asc_nulls_last(value_col))
        rank_struct = _make_rank_struct(
            rank().over(rank_window), F.count("*").over(rank_window)
        )
        df = df.withColumn(rank_col, when(col(value_col).isNotNull(), rank_struct))
    return df.withColumns(
        {name: expr.over(group_window) for name, expr in aggregates.items()}
    )


def _rank_by_counts(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    result = df
    for rank_col, value_col in ranks.items():
        result = join_lookup(
            result,
            _rank_distinct_values(df, keys, value_col, rank_col),
            [*keys, value_col],
        )
    if aggregates:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        result = join_lookup(result, df.groupBy(*keys).agg(*agg_exprs), keys)
    return result


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    counts_df = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()

    def assign_ranks(series: Series) -> DataFrame:
        last_rank = col("_last")
        cumulative_df = series.add({"_last": RunningSum(col("count"))}).frame
        return cumulative_df.select(
            *keys,
            value_col,
            _make_rank_struct(last_rank - col("count") + 1, last_rank).alias(rank_col),
        )

    return per_series(
        counts_df, keys, [value_col], assign_ranks, skew=measure_skew(df.select(*keys))
    )


def _make_rank_struct(first: Column, last: Column) -> Column:
    return struct(first.cast("long").alias("first"), last.alias("last"))
