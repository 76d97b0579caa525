"""Measure drift in indicator distributions relative to the model training period."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    to_date,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.functions.calendar import month_start
from candlewick.functions.numbers import DECIMALS
from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import checkpoint, stage

# Target number of indicator values per range partition. A task compares one range at a time.
RANGE_VALUES = 2_000_000
# Rows sampled per range to choose the range boundaries, which do not affect the results.
SAMPLE_ROWS = 32
# Approximate number of rows a task buffers and sorts at a time before the shuffle.
SORT_BUFFER_ROWS = 400_000

_PERIOD_KEYS = ["indicator_name", "month"]
# Months are keyed by their start date in epoch days; this sentinel marks the training period.
_TRAINING_MONTH_SENTINEL = -(2**31)
# Below this magnitude, a double can distinguish all values rounded to DECIMALS places.
_EXACT_ROUNDING_LIMIT = np.float64(10 ** (15 - DECIMALS))
_GROUP_KEY_FIELDS = {
    "indicator_name": pa.string(),
    "range": pa.int32(),
    "month": pa.int32(),
}
_VALUE_COUNTS_SCHEMA = pa.schema(
    {**_GROUP_KEY_FIELDS, "size": pa.int32(), "packed": pa.binary()}
)
_CUMULATIVE_COUNTS_TYPE = pa.struct({"in_training": pa.int64(), "in_month": pa.int64()})
_EXTREMES_SCHEMA = pa.schema(
    {
        **_GROUP_KEY_FIELDS,
        "count": pa.int64(),
        "places": pa.list_(_CUMULATIVE_COUNTS_TYPE),
    }
)


def compute_monthly_drift(
    features: DataFrame, columns: Sequence[str], training_end: date
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each later month from the training period.

    The training period covers the rows before ``training_end``. Returns ``indicator_name``,
    ``month_start``, the ``training_count`` and ``month_count`` of values, and ``drift``, which is
    null if either count is 0. Values are range-partitioned in a single shuffle, as compressed value
    counts. Lower ranges add a constant offset to all CDF differences within a range, so each range
    only has to report the two points where a month's difference is smallest and largest.
    """
    month = when(to_date("trading_date") >= training_end, month_start("trading_date"))
    month = coalesce(unix_date(month), lit(_TRAINING_MONTH_SENTINEL))
    rounded = (
        F.round(col(name).cast("double"), DECIMALS).alias(name) for name in columns
    )
    wide_df = stage(features.select(month.alias("month"), *rounded), "rounded")
    is_training = col("month") == _TRAINING_MONTH_SENTINEL

    counts, sample = _count_and_sample(wide_df, columns)
    counts = counts.unpivot("month", list(columns), "indicator_name", "month_count")
    training_count = F.sum(when(is_training, col("month_count"))).over(
        Window.partitionBy(_PERIOD_KEYS[0])
    )
    period_counts = (
        counts.withColumn("training_count", training_count)
        .where(~is_training)
        .fillna(0)
    )
    period_counts = checkpoint(
        period_counts.select(*_PERIOD_KEYS, "training_count", "month_count")
    )

    count_fn = partial(
        _count_values, borders=_compute_range_boundaries(sample, columns)
    )
    value_counts = join_lookup(
        wide_df.mapInArrow(count_fn, from_arrow_schema(_VALUE_COUNTS_SCHEMA)),
        period_counts,
        _PERIOD_KEYS,
    )
    by_range = value_counts.groupBy("indicator_name", "range")
    extremes = by_range.applyInArrow(
        _find_ks_extremes, from_arrow_schema(_EXTREMES_SCHEMA)
    )

    lower_ranges = Window.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    training_offset = F.sum(when(is_training, col("count"))).over(
        lower_ranges.partitionBy(_PERIOD_KEYS[0])
    )
    month_offset = F.sum("count").over(lower_ranges.partitionBy(*_PERIOD_KEYS))
    with_offsets = extremes.withColumns(
        {"training_below": training_offset, "month_below": month_offset}
    )
    with_offsets = with_offsets.fillna(0).select("*", inline("places"))
    training_cdf = try_divide(
        col("training_below") + col("in_training"), "training_count"
    )
    month_cdf = (col("month_below") + col("in_month")) / col("month_count")
    ks_distance = F.max(F.abs(training_cdf - month_cdf)).alias("drift")
    drift_df = (
        join_lookup(with_offsets, period_counts, _PERIOD_KEYS)
        .groupBy(*_PERIOD_KEYS)
        .agg(ks_distance)
    )
    result = period_counts.join(drift_df, _PERIOD_KEYS, "left").withColumn(
        "month", date_from_unix_date("month")
    )
    return result.withColumnRenamed("month", "month_start")


def _count_and_sample(
    wide_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, pa.Table]:
    """Count non-null values per month and sample rows for the range boundaries in a single scan.

    Each sampled row forms its own group, so ``max`` returns that row's values.
    """
    is_sampled = rand(seed=0) < SAMPLE_ROWS / RANGE_VALUES
    sample_id = when(is_sampled, monotonically_increasing_id()).otherwise(-1)
    counts = (count(name).alias(f"_count_{name}") for name in columns)
    max_values = (F.max(name).alias(name) for name in columns)
    grouped = wide_df.withColumn("_draw", sample_id).groupBy("month", "_draw")
    summary = checkpoint(grouped.agg(*counts, *max_values))
    totals = (F.sum(f"_count_{name}").alias(name) for name in columns)
    sample = summary.where(col("_draw") >= 0).select(*columns)
    return summary.groupBy("month").agg(*totals), sample.toArrow()


def _compute_range_boundaries(
    sample: pa.Table, columns: Sequence[str]
) -> dict[str, np.ndarray]:
    sorted_ordinals = {name: np.sort(_to_ordinals(sample[name])) for name in columns}
    return {
        name: np.unique(values[SAMPLE_ROWS::SAMPLE_ROWS])
        for name, values in sorted_ordinals.items()
    }


def _to_ordinals(rounded: pa.ChunkedArray) -> np.ndarray:
    """Encode non-missing values as integers that preserve order and ties and have small deltas."""
    values = rounded.to_numpy()
    values = values[~np.isnan(values)]
    scaled = np.rint(
        np.minimum(np.abs(values), _EXACT_ROUNDING_LIMIT) * 10**DECIMALS
    ).astype(np.int64)
    ulps_above_limit = np.maximum(np.abs(values), _EXACT_ROUNDING_LIMIT).view(
        np.int64
    ) - _EXACT_ROUNDING_LIMIT.view(np.int64)
    return np.where(values < 0, -1, 1) * (scaled + ulps_above_limit)


def _count_values(
    batches: Iterator[pa.RecordBatch], borders: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(prefetch_batches(batches)):
        table, records = table.sort_by("month"), []
        months = np.unique(
            table["month"].to_numpy(), return_index=True, return_counts=True
        )
        for month, offset, length in zip(*months):
            for name, boundaries in borders.items():
                ordinals = _to_ordinals(table[name].slice(offset, length))
                values, counts = np.unique(ordinals, return_counts=True)
                spans = pairwise(
                    [0, *np.searchsorted(values, boundaries).tolist(), len(values)]
                )
                records += [
                    (
                        name,
                        range_id,
                        month,
                        end - start,
                        _pack_value_counts(values[start:end], counts[start:end]),
                    )
                    for range_id, (start, end) in enumerate(spans)
                    if start < end
                ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_VALUE_COUNTS_SCHEMA))
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= SORT_BUFFER_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_value_counts(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the values, then byte-shuffle and compress them together with their counts.

    Deltas and counts are small, so their high bytes compress to almost nothing once grouped.
    """
    encoded = np.concatenate([values[:1], np.diff(values), counts]).astype("<i8")
    return pa.compress(
        encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_value_counts(tally: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(tally["packed"], 16 * tally["size"], "zstd"), np.uint8
    )
    deltas, counts = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(2, -1)
    return np.stack([np.cumsum(deltas), counts])


def _compute_cumulative_counts(tallies: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their cumulative counts, with a leading zero count."""
    values, counts = np.hstack(
        [np.empty((2, 0), np.int64), *map(_unpack_value_counts, tallies)]
    )
    order = values.argsort(kind="stable")
    return values[order], np.append(0, np.cumsum(counts[order]))


def _find_ks_extremes(tallies: pa.Table) -> pa.Table:
    """Find the points of minimum and maximum CDF difference for each month within one range.

    The CDFs are furthest apart at, or just below, one of the month's values.
    """
    counts_by_month, records = {}, []
    for row in tallies.to_pylist():
        counts_by_month.setdefault(row["month"], []).append(row)
    training_values, training_cumsum = _compute_cumulative_counts(
        counts_by_month.pop(_TRAINING_MONTH_SENTINEL, [])
    )
    group_key = tallies["indicator_name"][0].as_py(), tallies["range"][0].as_py()
    for month, month_rows in counts_by_month.items():
        month_values, month_cumsum = _compute_cumulative_counts(month_rows)
        in_training, in_month = (
            np.concatenate(
                [
                    counts[values.searchsorted(month_values, side)]
                    for side in ("left", "right")
                ]
            )
            for values, counts in (
                (training_values, training_cumsum),
                (month_values, month_cumsum),
            )
        )
        cdf_diffs = (
            in_training / max(month_rows[0]["training_count"], 1)
            - in_month / month_rows[0]["month_count"]
        )
        extremes = [
            (in_training[i], in_month[i])
            for i in (cdf_diffs.argmin(), cdf_diffs.argmax())
        ]
        records.append((*group_key, month, month_cumsum[-1], extremes))
    records.append((*group_key, _TRAINING_MONTH_SENTINEL, training_cumsum[-1], []))
    return pa.Table.from_struct_array(pa.array(records, pa.struct(_EXTREMES_SCHEMA)))
