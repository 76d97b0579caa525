"""Tests for dataset discovery and file reading."""

from __future__ import annotations

from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlewick import Entry, read_bars
from candlewick.indicators.enrich import enrich_in_file_order
from tests.builders import values


def test_nanosecond_timestamps_are_truncated_to_microseconds(spark, tmp_path):
    nanos = [1_678_588_200_123_456_789, -1, None]
    naive_data = {"n": [1, 2, 3], "clock": pa.array(nanos, pa.timestamp("ns"))}
    utc_data = {"n": [4], "instant": pa.array(nanos[:1], pa.timestamp("ns", "UTC"))}
    pq.write_table(pa.table(naive_data), tmp_path / "a.parquet")
    pq.write_table(pa.table(utc_data), tmp_path / "b.parquet")
    result = values(read_bars(spark, str(tmp_path)), order="n")
    expected_ts = datetime(2023, 3, 12, 2, 30, 0, 123456)
    assert result["clock"] == [
        expected_ts,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        None,
        None,
    ]
    assert result["instant"] == [None, None, None, expected_ts.replace(tzinfo=UTC)]
    assert spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "false"


def test_row_order_is_preserved_across_files_of_different_sizes(spark, tmp_path):
    for name, closes in {"b": [4.0], "c": [2.0, 1.0, 8.0], "a": [16.0, 8.0]}.items():
        pq.write_table(
            pa.table({"Close": closes}), tmp_path / f"{name}.parquet", row_group_size=2
        )
    entry = Entry("roc", ["Close"], {"roc": "roc"}, {"window": 1})
    bars = read_bars(spark, str(tmp_path), file_order=True)
    assert values(enrich_in_file_order(bars, [entry]), order="row_position") == {
        "row_position": [1, 2, 3, 4, 5, 6],
        "Close": [16, 8, 4, 2, 1, 8],
        "roc": [None, -50, -50, -50, -50, 700],
    }


def test_reads_nanosecond_column_present_only_in_later_file(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    pd.DataFrame({"id": [1]}).to_parquet(input_dir / "a.parquet")
    pd.DataFrame({"id": [2], "at": pd.to_datetime(["2024-01-02"])}).to_parquet(
        input_dir / "b.parquet"
    )
    assert sorted(read_bars(spark, str(input_dir)).collect()) == [
        (1, None),
        (2, datetime(2024, 1, 2)),
    ]
