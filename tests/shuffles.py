"""Measure the rows read and shuffle bytes written by Spark actions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` in a local session and return the number of shuffle bytes written."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    bytes_written = (
        metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    )
    before = bytes_written.getCount()
    action()
    return bytes_written.getCount() - before


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` in a local session and return the number of rows read from files."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    records_read = (
        metrics.getSourcesByName("executor").head().METRIC_INPUT_RECORDS_READ()
    )
    before = records_read.getCount()
    action()
    return records_read.getCount() - before


def measure_single_shuffle_bytes(rows: DataFrame, *keys: str) -> int:
    """Return the shuffle bytes written by repartitioning ``rows`` once by ``keys``."""
    writer = rows.repartition(*keys).write.format("noop").mode("overwrite")
    return measure_shuffle_bytes(rows.sparkSession, writer.save)


def generate_bars(
    spark: SparkSession, rows: int = 40_000, tickers: int = 200
) -> DataFrame:
    """Generate valid daily bars with random prices, enough for data to dominate shuffle overhead."""
    high, low, close, volume = (
        f"pmod(hash(id, {seed}), 999983) / 999983" for seed in range(4)
    )
    return spark.range(0, rows, 1, 2).selectExpr(
        "id as bar_id",
        f"concat('T', id % {tickers}) as ticker",
        f"cast(date'2024-01-01' + int(id / {tickers}) as timestamp_ntz) as trading_date",
        f"101 + {high} as high_price",
        f"99 + {low} as low_price",
        f"100 + {close} as close_price",
        f"bigint(1e6 * {volume}) as volume",
    )
