"""Every step type matches a plain Python reference, with or without splitting into blocks."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pytest import approx

from candlewick.frames import create_report_frame
from candlewick.operators import lookup
from candlewick.operators.averages import solve_linear_recurrence
from candlewick.operators.blocked_series import BLOCK
from candlewick.operators.series import per_series
from candlewick.operators.skew import measure_skew
from candlewick.operators.sorted_udf import RESTART, rebatch_by_series
from candlewick.operators.steps import (
    POSITION,
    ExponentialAverage,
    Rolling,
    RunningLast,
    RunningMax,
    RunningSum,
    Shift,
)
from tests.builders import values

ROW_COUNT = 300


def generate_readings() -> list[float | None]:
    rng = random.Random(3)
    gap = range(100, 170)
    return [
        None if i in gap or rng.random() < 0.05 else rng.gauss(0, 9)
        for i in range(ROW_COUNT)
    ]


def compute_ewma(inputs, alpha: float) -> list[float]:
    def step(acc, value):
        return acc if value is None else (1 - alpha) * acc + alpha * value

    return list(accumulate(inputs, step, initial=0.0))[1:]


def aggregate_non_null(agg_func, inputs):
    non_null = [value for value in inputs if value is not None]
    return agg_func(non_null) if non_null else None


def all_steps(series):
    x = col("x")
    slow_ewma = ExponentialAverage(x, 0.01)
    result = series.add(
        {
            "far_back": Shift(x, 75),
            "ahead": Shift(x, -2),
            "recent": Rolling(F.sum, x, 4),
            "coming": Rolling(F.min, x, 3, back=-3, complete=False),
        },
        {
            "total": RunningSum(x),
            "record": RunningMax(x, inclusive=False),
            "held": RunningLast(x),
            "twice_shifted": Shift("far_back", 40),
        },
        {"slow": slow_ewma, "slower": ExponentialAverage(slow_ewma, lit(0.02))},
        {"lagged_average": Shift("slower")},
    )
    return result.frame


def check_all_steps(spark) -> None:
    x = generate_readings()
    rows = [(key, 3 * i, x[i]) for key in ("before", "long") for i in range(ROW_COUNT)]
    df = create_report_frame(
        spark, rows + [("short", 1, 1.0)], "key string, at long, x double"
    )
    result = values(
        per_series(df, ["key"], ["at"], all_steps).where("key = 'long'"), "at"
    )
    windows = [x[i - 3 : i + 1] if i >= 3 else [None] for i in range(ROW_COUNT)]
    nested_ewma = compute_ewma(compute_ewma(x, 0.01), 0.02)
    expected = {
        POSITION: list(range(1, ROW_COUNT + 1)),
        "far_back": [None] * 75 + x[:-75],
        "ahead": x[2:] + [None] * 2,
        "recent": [None if None in window else sum(window) for window in windows],
        "coming": [aggregate_non_null(min, x[i + 1 : i + 4]) for i in range(ROW_COUNT)],
        "total": [aggregate_non_null(sum, x[: i + 1]) for i in range(ROW_COUNT)],
        "record": [aggregate_non_null(max, x[:i]) for i in range(ROW_COUNT)],
        "held": [
            aggregate_non_null(lambda xs: xs[-1], x[: i + 1]) for i in range(ROW_COUNT)
        ],
        "twice_shifted": [None] * 115 + x[:-115],
        "slower": nested_ewma,
        "lagged_average": [None] + nested_ewma[:-1],
    }
    for name, expected_values in expected.items():
        assert result[name] == approx(expected_values), name


def test_steps_match_python_reference(spark, either_route):
    check_all_steps(spark)


def test_blocked_steps_with_no_broadcast_and_small_batches(
    spark, small_tasks, monkeypatch, setting
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    check_all_steps(spark)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(600_000).withColumn(
        "key", expr("if(id % 3 = 0, 0, 1 + id % 1000)")
    )


def test_skewed_series_is_detected_and_split_into_balanced_blocks(lopsided):
    def count_rows_per_group(series):
        is_split = lit(BLOCK in series.group).alias("is_cut")
        return (
            series.frame.groupBy(*series.group).count().select("key", "count", is_split)
        )

    groups = per_series(lopsided, ["key"], ["id"], count_rows_per_group).collect()
    assert {group.key for group in groups if group.is_cut} == {0}
    assert sum(group["count"] for group in groups) == 600_000
    assert max(group["count"] for group in groups) < 60_000


def test_measure_skew_detects_all_hot_keys(spark):
    keys_df = spark.range(90_000).select(expr("if(id < 75000, id % 150, id) as key"))
    non_skewed_df, skewed_df = measure_skew(keys_df, max_key_rows=100).split(keys_df)
    assert (non_skewed_df.count(), skewed_df.distinct().count()) == (15_000, 150)


@pytest.mark.parametrize("broadcast_bytes", [0, lookup.BROADCAST_BYTES])
def test_join_lookup_matches_hot_and_regular_keys(
    spark, lopsided, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") + 1).alias("found")
    )
    joined_df = lookup.join_lookup(lopsided, lookup_df, ["key"])
    assert joined_df.count() == 600_000
    assert joined_df.where(
        "found is distinct from if(key < 500, key + 1, null)"
    ).isEmpty()


@given(st.lists(st.tuples(st.floats(0, 1), st.floats(-1e6, 1e6)), min_size=1))
def test_solve_linear_recurrence_matches_sequential_evaluation(terms):
    expected = list(
        accumulate(terms, lambda acc, term: term[0] * acc + term[1], initial=0.0)
    )
    assert list(solve_linear_recurrence(*np.array(terms).T)) == approx(
        expected[1:], abs=1e-6
    )


@given(st.lists(st.integers(1, 9), min_size=1), st.integers(1, 12))
def test_rebatch_reassembles_series_across_batches(lengths, batch_size):
    table = pa.table({RESTART: [i == 0 for length in lengths for i in range(length)]})
    assert [
        len(series) for series in rebatch_by_series(iter(table.to_batches(batch_size)))
    ] == lengths
