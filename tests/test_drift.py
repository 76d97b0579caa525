"""Test that drift is the exact Kolmogorov-Smirnov distance regardless of range partitioning."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, randn

from candlewick.analysis import drift
from candlewick.frames import create_report_frame
from tests.shuffles import count_rows_read, measure_shuffle_bytes

MONTHS = [date(2024, month, 1) for month in (1, 2, 3, 4)]


def distance(left: np.ndarray, right: np.ndarray) -> float:
    points = np.concatenate([left, right])
    ecdfs = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (left, right)
    )
    return np.abs(np.subtract(*ecdfs)).max()


@pytest.mark.parametrize("range_values", [50, 10**9])
def test_ks_distance_matches_reference_with_ties_and_extreme_values(
    spark, monkeypatch, range_values
):
    monkeypatch.setattr(drift, "RANGE_VALUES", range_values)
    rng = np.random.default_rng(0)
    shape = (len(MONTHS), 400)
    edge_values = [
        0,
        1e-6,
        999_999_999.999999,
        1e9,
        1_000_000_000.000001,
        1e15,
        1e300,
        np.inf,
    ]
    series = {
        "smooth": rng.normal(
            np.arange(len(MONTHS))[:, None] ** 2 / 2, size=shape
        ).round(6),
        "tied": rng.integers(3, size=shape).astype(float),
        "extreme": rng.choice(edge_values, shape) * rng.choice([-1, 1], shape),
    }
    rows = [
        (month, *values, None if month_index else 1.0, 1.0 if month_index else None)
        for month_index, month in enumerate(MONTHS)
        for values in zip(
            *(feature[month_index].tolist() for feature in series.values())
        )
    ]
    columns = [*series, "only_early", "only_late"]
    schema = "trading_date date, " + ", ".join(f"{name} double" for name in columns)
    result = drift.compute_monthly_drift(
        create_report_frame(spark, rows, schema), columns, MONTHS[1]
    ).collect()

    expected = {}
    for month_index, month in list(enumerate(MONTHS))[1:]:
        expected |= {
            ("only_early", month): (400, 0, None),
            ("only_late", month): (0, 400, None),
        }
        for name, values in series.items():
            expected[name, month] = (
                400,
                400,
                pytest.approx(distance(values[0], values[month_index])),
            )
    assert {row[:2]: row[2:] for row in result} == expected


def test_total_shuffle_size_is_under_eight_bytes_per_value(spark):
    day = lit(MONTHS[0]) + (col("id") % 120).cast("int")
    df = spark.range(200_000).select(day.alias("trading_date"), randn(0).alias("value"))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: drift.compute_monthly_drift(df, ["value"], MONTHS[2]).collect()
    )
    assert 0 < shuffle_bytes < 8 * 200_000


def test_scans_input_once_and_rounded_copy_twice(spark):
    day = lit(MONTHS[0]) + (col("id") % 120).cast("int")
    df = spark.range(50_000).select(day.alias("trading_date"), randn(0).alias("value"))
    rows_read = count_rows_read(
        spark, lambda: drift.compute_monthly_drift(df, ["value"], MONTHS[2]).collect()
    )
    assert rows_read == 3 * 50_000


def test_sampled_boundaries_produce_balanced_ranges(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGE_VALUES", 1000)
    wide_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id % 2 as month", "double(id) as value"
    )
    counts, sample = drift._count_and_sample(wide_df, ["value"])
    assert dict(counts.collect()) == {0: 10_000, 1: 10_000}
    boundaries = (
        drift._compute_range_boundaries(sample, ["value"])["value"] / 10**drift.DECIMALS
    )
    assert len(boundaries) < 30
    assert np.diff([0, *boundaries, 20_000]).max() < 2000


@pytest.mark.parametrize("range_values", [1, 10**9])
def test_handles_nulls_duplicates_and_undated_rows_regardless_of_sampling(
    spark, monkeypatch, range_values
):
    monkeypatch.setattr(drift, "RANGE_VALUES", range_values)
    training_rows = [(MONTHS[0], 1.0), (MONTHS[0], None), (None, 3.0)]
    later_rows = [
        (MONTHS[1], 2.0),
        (MONTHS[1], 2.0),
        (MONTHS[1], None),
        (MONTHS[2], None),
    ]

    def collect_drift(rows: list[tuple]) -> dict:
        features = create_report_frame(spark, rows, "trading_date date, value double")
        result = drift.compute_monthly_drift(features, ["value"], MONTHS[1])
        return {row.month_start: row[2:] for row in result.collect()}

    assert collect_drift(training_rows + later_rows) == {
        MONTHS[1]: (2, 2, 0.5),
        MONTHS[2]: (2, 0, None),
    }
    assert collect_drift(later_rows) == {
        MONTHS[1]: (0, 2, None),
        MONTHS[2]: (0, 0, None),
    }
    assert collect_drift([]) == {}
