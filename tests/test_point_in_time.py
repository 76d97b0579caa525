"""Test point-in-time indicators against a full recomputation as of each bar's arrival."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlewick.analysis.features import build_clean_features
from candlewick.analysis.point_in_time import build_point_in_time_features
from candlewick.indicators.catalogue import INDICATOR_COLUMNS
from candlewick.operators.bars import (
    BAR_IDENTITY,
    bar_checks,
    select_core_columns,
    filter_valid_rows,
)
from candlewick.operators.versioned_fold import fold_versions
from candlewick.sources.tables import read_table
from tests.builders import (
    override_rows,
    make_flat_bars,
    frame,
    make_rising_bars,
    make_zigzag_bars,
)
from tests.compare import assert_same_rows


def recompute_at_each_arrival(raw_df: DataFrame) -> DataFrame:
    """Enrich the snapshot as of each arrival as a separate series and keep the arriving bar's row."""
    valid_df = select_core_columns(filter_valid_rows(raw_df, bar_checks()))
    arrivals_df = valid_df.select("ticker", col("bar_id").alias("arrival"))
    history_df = valid_df.join(arrivals_df, "ticker").where("bar_id <= arrival")
    snapshots_df = history_df.withColumns(
        {"name": col("ticker"), "ticker": col("arrival").cast("string")}
    )
    position = F.count("*").over(Window.partitionBy("ticker").orderBy("trading_date"))
    features_df = (
        build_clean_features(snapshots_df)
        .withColumn("known_bars", position)
        .where("bar_id = arrival")
    )
    result_df = features_df.withColumn("ticker", col("name"))
    return result_df.select(
        *BAR_IDENTITY, "close_price", "known_bars", *INDICATOR_COLUMNS
    )


@pytest.fixture(scope="module")
def disorder(spark):
    """Return synthetic out-of-order and corrected bars with their expected output."""
    rng = random.Random(0)

    def make_corrections(bars: list[dict], count: int) -> list[dict]:
        return [
            bar
            | {
                "close_price": bar["low_price"] + rng.random(),
                "volume": rng.randrange(3),
            }
            for bar in rng.choices(bars, k=count)
        ]

    bars_to_shuffle = make_zigzag_bars(120, "shuffled")
    bars_to_correct = make_zigzag_bars(50, "disputed")
    bars = rng.sample(bars_to_shuffle + make_corrections(bars_to_shuffle, 80), 200)
    bars += (
        bars_to_correct
        + make_corrections([bars_to_correct[0], bars_to_correct[40]], 90)
        + make_corrections(bars_to_correct, 20)
    )
    bars += make_zigzag_bars(45, "backwards")[::-1] + make_zigzag_bars(45, "backwards")
    bars += (
        make_flat_bars()
        + make_zigzag_bars(1, "single")
        + make_zigzag_bars(5, None)
        + make_zigzag_bars(5, "")
    )
    bars += make_zigzag_bars() + override_rows(
        make_zigzag_bars(), range(1, 40, 2), close_price=float("nan")
    )
    bars += override_rows(make_zigzag_bars(60, "idle"), range(10, 50), volume=0)
    bars += override_rows(make_rising_bars(), range(1, 41), volume=2**59 + 1)
    raw_df = frame(spark, [bar | {"bar_id": 3 * i} for i, bar in enumerate(bars)])
    return raw_df, recompute_at_each_arrival(raw_df).toArrow()


@given(st.lists(st.integers(-3, 20), min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_fold_versions_matches_full_recompute_after_each_upsert(keys):
    values = np.array([f"{i} " for i in range(len(keys))], np.dtypes.StringDType())
    prefixes, totals = fold_versions(np.array(keys), values, np.strings.add)
    latest_by_key = {}
    for i, key in enumerate(keys):
        latest_by_key[key] = values[i]
        assert prefixes[i] == "".join(
            latest_by_key[k] for k in sorted(latest_by_key) if k < key
        )
        assert totals[i] == "".join(latest_by_key[k] for k in sorted(latest_by_key))


@pytest.mark.parametrize("max_task_rows", [1, 70, 50_000])
def test_late_and_corrected_bars_take_effect_on_arrival(disorder, max_task_rows):
    raw_df, expected = disorder
    assert_same_rows(build_point_in_time_features(raw_df, max_task_rows), expected)
