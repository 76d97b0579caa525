"""Apply a computation to each ordered series in a DataFrame, regardless of series length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlewick.functions.names import all_not_null, quote_columns, column
from candlewick.operators.blocked_series import BLOCK, LAST_BLOCK, BlockedSeries
from candlewick.operators.skew import SkewProfile, measure_single_key, measure_skew
from candlewick.operators.whole_series import Series

_CONSTANT_KEY = "_only_key"


def per_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[Series], DataFrame],
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Apply ``compute`` to each series, splitting those with heavy (skewed) keys into blocks.

    Rows with a null key are dropped. If ``keys`` is empty, the entire DataFrame is treated as one
    series and is always split into blocks.

    Args:
        df: Input DataFrame.
        keys: Columns that identify a series.
        order: Columns to sort each series by.
        compute: Builds the result from a ``Series``. Called once for the light keys and again for
            any heavy keys.
        prepare: Pre-aggregates rows before numbering, grouping by the keys and additional columns.
            For light keys it reuses their single shuffle; for heavy keys it combines map-side.
        skew: Key size profile, measured on a cheaper DataFrame with at least as many rows per key.
    """
    if not keys:
        keyed_df = (prepare(df) if prepare else df).withColumn(_CONSTANT_KEY, lit(0))
        skew = skew or measure_single_key(keyed_df)
        return _compute_in_blocks(keyed_df, [_CONSTANT_KEY], order, compute, skew).drop(
            _CONSTANT_KEY
        )

    keyed_df = df.where(all_not_null(keys))
    skew = skew or measure_skew(keyed_df.select(*quote_columns(keys)))
    light_df, heavy_df = skew.split(keyed_df)
    if prepare or skew.tasks:
        light_df = skew.deal(light_df, keys)
    result = compute(Series.of(prepare(light_df) if prepare else light_df, keys, order))
    if heavy_df is None:
        return result
    return result.unionByName(
        _compute_in_blocks(
            prepare(heavy_df) if prepare else heavy_df, keys, order, compute, skew
        )
    )


def _compute_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Callable[[Series], DataFrame],
    skew: SkewProfile,
) -> DataFrame:
    # Grouped Python UDFs cannot resolve column names that contain a dot or a backtick.
    safe_keys = [
        key if key.isidentifier() else f"_key_{index}" for index, key in enumerate(keys)
    ]
    key_aliases = {
        name: column(key) for name, key in zip(safe_keys, keys) if name != key
    }
    series = BlockedSeries.cut(df.withColumns(key_aliases), safe_keys, order, skew)
    return compute(series).drop(BLOCK, LAST_BLOCK, *key_aliases)
