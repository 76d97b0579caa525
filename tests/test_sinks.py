"""Table writes are atomic. Spark's embedded Derby is used in place of PostgreSQL."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import expr
from candlewick.sinks.folder import FolderDatabase
from tests.builders import values


def ids(df) -> list[int]:
    return values(df, order="id")["id"]


def test_repeated_overwrites_retain_two_versions(spark, tmp_path):
    database = FolderDatabase(spark, str(tmp_path))
    for row_count in range(1, 6):
        database.save(spark.range(row_count), "bars")
    with pytest.raises(Exception, match="broken"):
        database.save(
            spark.range(1).select(expr("bigint(raise_error('broken')) as id")), "bars"
        )
    assert len(list((tmp_path / "bars").iterdir())) == 2
    assert spark.read.parquet(*database.paths("bars")).count() == 5
