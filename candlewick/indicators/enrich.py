"""Add a catalogue's indicator columns to a DataFrame of bars."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from candlewick.functions.names import all_not_null, quote_columns, column
from candlewick.indicators.calculation import Calculation
from candlewick.indicators.catalogue import (
    BarColumns,
    Catalogue,
    default_catalogue,
    select_default_entries,
    output_columns,
)
from candlewick.operators.series import per_series
from candlewick.operators.skew import SkewProfile
from candlewick.operators.steps import POSITION
from candlewick.operators.whole_series import Series
from candlewick.sources.parquet import FILE_ORDER

log = logging.getLogger(__name__)


def enrich(
    bars: DataFrame,
    catalogue: Catalogue | None = None,
    *,
    key: str | Sequence[str] | None = None,
    order: Sequence[str] | None = None,
    strict: bool = False,
    errors_column: str | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Return the bars with one additional column per catalogue output.

    Input columns are preserved unless an output with the same name overwrites them.
    Rows with a null key are dropped. A failed indicator logs a warning and yields nulls.

    The result is lazy, but this call runs a small job to detect series too long for one task,
    then sorts and stages any it finds. Filter tickers before enriching, and dates after.

    Args:
        bars: Input DataFrame with one row per bar.
        catalogue: Indicators to compute. Defaults to the seventeen standard columns.
        key: The column or columns that identify a series. Defaults to the ticker; a DataFrame
            without that column is treated as a single series.
        order: Sort columns within each series. See ``default_order``.
        strict: Raise when an indicator fails, instead of returning nulls.
        errors_column: Name of an extra column that maps each Python indicator that failed for the
            row's series to its error.
        skew: Precomputed key sizes, if available.
    """
    calculation = Calculation(resolve_catalogue(bars, catalogue), bars.schema, strict)
    return calculate(
        bars, calculation, key=key, order=order, errors_column=errors_column, skew=skew
    )


def calculate(
    bars: DataFrame,
    calculation: Calculation,
    *,
    key: str | Sequence[str] | None = None,
    order: Sequence[str] | None = None,
    errors_column: str | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Like ``enrich``, but takes a prebuilt ``Calculation`` that the caller can inspect."""
    columns = dict.fromkeys(
        [*bars.columns, *calculation.outputs, *filter(None, [errors_column])]
    )

    def compute(series: Series) -> DataFrame:
        return calculation.add_to(series, errors_column).frame.select(
            *quote_columns(columns)
        )

    keys = resolve_series_keys(bars, key)
    return per_series(bars, keys, order or default_order(bars), compute, skew=skew)


def enrich_by_date(
    bars: DataFrame,
    catalogue: Catalogue | None = None,
    *,
    key: str | Sequence[str] | None = None,
) -> DataFrame:
    """Enrich in date order, including late-arriving bars. Null dates yield null indicators."""
    catalogue = resolve_catalogue(bars, catalogue)
    keys = resolve_series_keys(bars, key)
    date_col = BarColumns.detect(bars.columns).date
    order = list(dict.fromkeys([date_col, *default_order(bars)]))
    dated_df = enrich(
        bars.where(column(date_col).isNotNull()), catalogue, key=keys, order=order
    )
    undated_df = bars.where(column(date_col).isNull()).drop(*output_columns(catalogue))
    if keys:
        undated_df = undated_df.where(all_not_null(keys))
    return dated_df.unionByName(undated_df, allowMissingColumns=True)


def enrich_in_file_order(
    bars: DataFrame, catalogue: Catalogue | None = None
) -> DataFrame:
    """Enrich bars read with ``file_order`` in that order only, and add ``row_position``."""
    calculation = Calculation(resolve_catalogue(bars, catalogue), bars.schema)
    columns = dict.fromkeys([*bars.drop(*FILE_ORDER).columns, *calculation.outputs])

    def compute(series: Series) -> DataFrame:
        position = col(POSITION).alias("row_position")
        return calculation.add_to(series).frame.select(
            position, *quote_columns(columns)
        )

    return per_series(bars, resolve_series_keys(bars), FILE_ORDER, compute)


def add_indicators(series: Series, *columns: str) -> Series:
    """Add the given default catalogue columns to a series, or all of them if none are given."""
    catalogue = select_default_entries(*columns) if columns else default_catalogue()
    return Calculation(catalogue, series.frame.schema, strict=True).add_to(series)


def resolve_series_keys(
    bars: DataFrame, key: str | Sequence[str] | None = None
) -> list[str]:
    """Return the key columns (default: ticker), or ``[]`` if a single named column is missing."""
    if key is not None and not isinstance(key, str):
        return list(key)
    key_col = key or BarColumns.detect(bars.columns).ticker
    if key_col not in bars.columns:
        log.warning("There is no column %s, so all bars form one series", key_col)
        return []
    return [key_col]


def default_order(bars: DataFrame) -> list[str]:
    """Return the arrival-order columns (sequence number, file position), falling back to date."""
    bar_columns = BarColumns.detect(bars.columns)
    for candidates in ([bar_columns.sequence, *FILE_ORDER], [bar_columns.date]):
        if order := [name for name in candidates if name in bars.columns]:
            return order
    raise ValueError("Nothing says in which order the bars come; pass order=[...]")


def resolve_catalogue(bars: DataFrame, catalogue: Catalogue | None = None) -> Catalogue:
    """Return the given catalogue, or the default one mapped to the input's column names."""
    return (
        default_catalogue(BarColumns.detect(bars.columns))
        if catalogue is None
        else catalogue
    )


def report_failures(enriched_df: DataFrame, errors_column: str) -> dict[str, str]:
    """Log a warning per indicator that failed for any series; return error summaries by label."""
    counts = (
        enriched_df.select(explode(column(errors_column)).alias("label", "error"))
        .groupBy("label")
        .agg(count("*"), F.min("error"))
    )
    failures = {
        label: f"{rows} rows, as by {error}" for label, rows, error in counts.collect()
    }
    for label, failure in failures.items():
        log.warning("Indicator %s is left blank on %s", label, failure)
    return failures
