"""Task count scales with the number of bars, so task size stays bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from candlewick import enrich
from candlewick.indicators.catalogue import select_default_entries
from candlewick.indicators.enrich import add_indicators
from candlewick.operators import skew
from candlewick.operators.bars import to_daily_series, daily_closes
from tests.compare import assert_same_rows
from tests.shuffles import generate_bars


def rsi_of_bars(bars: DataFrame) -> DataFrame:
    return enrich(bars, select_default_entries("rsi_14d"))


def rsi_of_days(bars: DataFrame) -> DataFrame:
    return add_indicators(to_daily_series(daily_closes(bars)), "rsi_14d").frame


@pytest.mark.parametrize("compute", [rsi_of_bars, rsi_of_days])
def test_partition_size_is_bounded_with_single_shuffle(
    spark, monkeypatch, capsys, compute
):
    bars = generate_bars(spark, rows=100_000, tickers=5000)
    expected = compute(bars).toArrow()
    monkeypatch.setattr(skew, "TASK_ROWS", 3000)
    result_df = compute(bars)
    result_df.explain("formatted")
    assert capsys.readouterr().out.count(") Exchange\n") == 1
    actual = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 2 * 3000
    assert_same_rows(actual.drop_columns("task"), expected)
