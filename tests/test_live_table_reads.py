"""Tests for live screening table reads: skew detection from pre-aggregated row counts."""

from __future__ import annotations

import pytest

from candlewick.analysis.features import build_latest_features
from candlewick.operators.skew import measure_skew
from tests.builders import frame, values


def assign_bar_ids(bars: list[dict], first_id: int) -> list[dict]:
    return [bar | {"bar_id": first_id + offset} for offset, bar in enumerate(bars)]


def test_skew_detection_sums_counts_per_key(spark):
    counts_df = spark.sql(
        "VALUES ('a', 60), ('a', 60), ('b', 90) AS sizes(ticker, bars)"
    )
    skew = measure_skew(counts_df, 100, counted_in="bars")
    assert skew.largest == 120
    assert [
        values(split_df, "ticker")["ticker"] for split_df in skew.split(counts_df)
    ] == [["b"], ["a", "a"]]
