"""Enrich bars from a user-maintained catalogue table with one indicator and window per row."""

from __future__ import annotations

import logging
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from candlewick.frames import union_all
from candlewick.indicators.calculation import Calculation
from candlewick.indicators.catalogue import Entry, default_catalogue
from candlewick.operators.bars import BAR_VALUES
from candlewick.operators.series import per_series
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.steps import Shift
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage
from candlewick.sinks.database import Database

log = logging.getLogger(__name__)

# Indicators with one output and one window, which a single table row can specify.
STORED_KINDS = ("rsi", "roc", "williams_r", "cmf", "vwap", "atr", "eom")

# Larger catalogues are processed in several passes over the bars to limit row width.
ENTRIES_PER_PASS = 32

_INDICATOR_VALUE_TYPE = "struct<spec_id: long, failed: boolean, value: double>"


def run_stored_catalogue(
    bars: DataFrame,
    specs: DataFrame,
    database: Database,
    table: str = "indicator_values",
) -> DataFrame:
    """Save non-null values as ``spec_id, bar_id, value``; return a summary per entry and ticker.

    ``specs`` has ``spec_id``, ``output_name``, ``kind`` and ``window_rows``. An entry with an
    unsupported kind or invalid window logs a warning and is marked ``failed``; others still run.
    """
    bars = bars.select("ticker", "bar_id", *BAR_VALUES)
    skew = measure_skew(bars.select("ticker"))
    spec_rows, batch_dfs = specs.toLocalIterator(), []
    while (batch := list(islice(spec_rows, ENTRIES_PER_PASS))) or not batch_dfs:
        batch_dfs.append(_compute_indicator_values(bars, batch, skew))
    values_df = union_all(batch_dfs)
    database.save(values_df.select("spec_id", "bar_id", "value").dropna(), table)
    summary_df = values_df.groupBy("spec_id", "ticker", "failed").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        F.max(when(col("is_last"), col("value"))).alias("final_value"),
    )
    return summary_df.join(specs, "spec_id").select(
        "spec_id",
        "ticker",
        "output_name",
        "failed",
        "value_count",
        "mean_value",
        "final_value",
    )


def _spec_to_entry(spec: Row, name: str) -> Entry | None:
    if spec.kind not in STORED_KINDS or (spec.window_rows or 0) < 1:
        log.warning(
            "Catalogue entry %s is left blank: its kind or window is unusable", spec
        )
        return None
    inputs = next(
        entry.inputs for entry in default_catalogue() if entry.kind == spec.kind
    )
    return Entry(spec.kind, inputs, {spec.kind: name}, {"window": spec.window_rows})


def _compute_indicator_values(
    bars: DataFrame, specs: list[Row], skew: SkewProfile
) -> DataFrame:
    """Compute and stage values in wide format, then unpivot to one row per bar and entry."""
    entries = {
        f"value_{index}": _spec_to_entry(spec, f"value_{index}")
        for index, spec in enumerate(specs)
    }
    calculation = Calculation(list(filter(None, entries.values())), bars.schema)

    def compute(series: Series) -> DataFrame:
        enriched_df = calculation.add_to(
            series.add({"_next": Shift("bar_id", -1)})
        ).frame
        is_last = isnull("_next").alias("is_last")
        return enriched_df.select("ticker", "bar_id", is_last, *calculation.outputs)

    value_structs = [
        struct(
            lit(spec.spec_id), lit(not entry), col(name) if entry else lit(None)
        ).cast(_INDICATOR_VALUE_TYPE)
        for spec, (name, entry) in zip(specs, entries.items())
    ]
    wide_df = stage(
        per_series(bars, ["ticker"], ["bar_id"], compute, skew=skew), "values"
    )
    unpivot_expr = inline(array(*value_structs).cast(f"array<{_INDICATOR_VALUE_TYPE}>"))
    return wide_df.select("ticker", "bar_id", "is_last", unpivot_expr)
