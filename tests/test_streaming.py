"""Streaming results match batch results across restarts and replayed micro-batches."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from candlewick import enrich
from candlewick.analysis.features import build_latest_features
from candlewick.frames import create_report_frame
from candlewick.sources.tables import TRADE_SCHEMA
from candlewick.streaming.loads import LandingFolderLoader
from candlewick.streaming.trades import BarsFromTrades
from tests.builders import frame, make_rising_bars, values, make_zigzag_bars
from tests.compare import assert_same_rows


@pytest.fixture
def trade_deliveries(spark) -> list[DataFrame]:
    """Return two batches; the second has a duplicate, a prior-day trade and an invalid trade."""
    day1_ts = datetime(2024, 1, 1, 23, 59, 30)
    day2_ts = datetime(2024, 1, 2, 0, 14, 59)
    batch1 = [(1, "A", day1_ts, 10.0, 1), (2, "A", day2_ts, 20.0, 3)]
    batch2 = [
        batch1[0],
        (3, "A", day1_ts.replace(second=0), 40.0, 1),
        (4, "A", day1_ts, 9.0, 0),
    ]
    return [
        create_report_frame(spark, trades, TRADE_SCHEMA) for trades in (batch1, batch2)
    ]


def test_late_trade_rewrites_only_its_bucket_within_the_hour(spark, tmp_path):
    job = BarsFromTrades(spark, str(tmp_path), buckets=4)
    trade_ts = datetime(2024, 1, 2, 9, 30)
    initial_trades = [
        (trade_id, f"T{trade_id}", trade_ts, 10.0, 1) for trade_id in range(20)
    ]
    job.process(create_report_frame(spark, initial_trades, TRADE_SCHEMA), 0)
    initial_files = set(tmp_path.glob("bars/*/*/*.parquet"))
    job.process(
        create_report_frame(spark, [(20, "T0", trade_ts, 12.0, 2)], TRADE_SCHEMA), 1
    )
    rewritten_files = initial_files - set(tmp_path.glob("bars/*/*/*.parquet"))
    assert (len(initial_files), len(rewritten_files)) == (4, 1)
    assert values(job.result(), "ticker")["volume"] == [3] + [1] * 19


def test_loads_datasets_with_different_schemas_in_one_batch(spark, tmp_path):
    bars = frame(spark, make_zigzag_bars(20) + make_rising_bars(20))
    casts = {
        "trading_date": to_date("trading_date"),
        "close_price": col("close_price").cast("decimal(14, 4)"),
    }
    datasets = {
        "bars": bars,
        "funds": bars.select("bar_id", "ticker", *casts).withColumns(casts),
        "index": frame(spark, make_zigzag_bars(20))
        .drop("ticker")
        .withColumn("volume", lit(0.5)),
    }
    for name, df in datasets.items():
        df.write.parquet(f"{tmp_path}/landing/{name}")
    job = LandingFolderLoader(spark, f"{tmp_path}/job", f"{tmp_path}/landing")
    job.start(job.arrivals()).awaitTermination()
    loaded_datasets = {
        df.first().dataset_name: df.drop("dataset_name") for df in job.by_layout()
    }
    for name, df in datasets.items():
        assert_same_rows(loaded_datasets[name], enrich(df))
    assert len(job.result().collect()) == 100
    assert values(job.summaries.read(), "dataset_name")["ticker_count"] == [2, 2, None]
