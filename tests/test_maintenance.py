"""Tests for jobs on stored tables: validation, quarantine and stored catalogue runs."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit
from candlewick.frames import create_report_frame
from candlewick.jobs import stored_catalogue
from candlewick.jobs.validation import validate
from candlewick.sinks.folder import FolderDatabase
from candlewick.sources.tables import SCHEMAS
from tests.builders import frame, make_rising_bars, values


@pytest.fixture
def database(spark, tmp_path):
    return FolderDatabase(spark, f"{tmp_path}/database")


def list_partition_files(tmp_path, month: str) -> set:
    files = set(tmp_path.glob(f"table/trade_month={month}-01/*.parquet"))
    assert files
    return files


def test_quarantined_rows_record_first_failed_check(spark, database):
    valid_bar = make_rising_bars(1)[0]
    overrides = [
        {},
        {},
        {"ticker": "", "trading_date": None},
        {"trading_date": None, "volume": None},
        {"high_price": math.nan, "volume": -1},
        {"low_price": 500, "volume": -1},
        {"volume": -1},
    ]
    bars = [
        valid_bar | override | {"bar_id": bar_id}
        for bar_id, override in enumerate(overrides)
    ]
    result = validate(frame(spark, bars), database)
    rejection_reasons = [
        "superseded",
        "no_ticker",
        "no_date",
        "missing_value",
        "bad_price",
        "bad_volume",
    ]
    quarantined = values(database.read("quarantined_bars"))
    assert quarantined["verdict"] == rejection_reasons
    assert math.isnan(quarantined["high_price"][3])
    assert values(result.accepted)["bar_id"] == [1]
    assert result.counts == dict.fromkeys(["ok", *rejection_reasons], 1)


def test_validation_error_lists_missing_and_mistyped_columns(spark, database):
    bars_df = (
        frame(spark, make_rising_bars())
        .drop("volume")
        .withColumn("low_price", lit("low"))
    )
    with pytest.raises(ValueError, match="low_price, volume"):
        validate(bars_df, database)


def test_large_stored_catalogue_runs_in_multiple_passes(
    spark, database, monkeypatch, caplog
):
    monkeypatch.setattr(stored_catalogue, "ENTRIES_PER_PASS", 2)
    rows = [(1, "x", "roc", 1), (2, "x", "roc", 3), (3, "y", "tide", 2)]
    specs_df = create_report_frame(spark, rows, SCHEMAS["indicator_specs"])
    summary_df = stored_catalogue.run_stored_catalogue(
        frame(spark, make_rising_bars(5)), specs_df, database
    )
    result = values(summary_df, order="spec_id")
    assert (result["value_count"], result["failed"]) == (
        [4, 2, 0],
        [False, False, True],
    )
    assert database.read("indicator_values").count() == 6
    assert "tide" in caplog.text
