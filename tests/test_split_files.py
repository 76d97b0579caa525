"""Tasks write rows directly to a few partition directories, without a shuffle."""

from __future__ import annotations

from pyspark.sql.functions import month

from candlewick.frames import MAX_OPEN_FILES_SETTING, write_partitioned
from tests.compare import assert_same_rows
from tests.shuffles import generate_bars, measure_shuffle_bytes


def test_write_partitioned_avoids_shuffle_and_restores_session_config(spark, tmp_path):
    bars = generate_bars(spark).withColumn("month", month("trading_date"))
    original_max_open_files = spark.conf.get(MAX_OPEN_FILES_SETTING)
    assert (
        measure_shuffle_bytes(
            spark, lambda: write_partitioned(bars, "month", f"{tmp_path}/months")
        )
        == 0
    )
    assert spark.conf.get(MAX_OPEN_FILES_SETTING) == original_max_open_files
    assert_same_rows(spark.read.parquet(f"{tmp_path}/months"), bars)
