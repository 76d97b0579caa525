"""Fixtures for the corpus tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from candlewick.operators import lookup


@pytest.fixture
def no_broadcasts(monkeypatch, setting):
    """Disable broadcast joins to simulate a corpus with large lookup tables."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def uses_python(monkeypatch):
    """Return a function that checks a DataFrame and all staged tables for Python UDFs."""
    staged_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        staged_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)

    def has_python_udf(result_df) -> bool:
        plans = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in [result_df, *staged_dfs]
        )
        return any(re.search("Python|Pandas|InArrow", plan) for plan in plans)

    return has_python_udf
