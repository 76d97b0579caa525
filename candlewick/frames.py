"""Driver-side helpers for DataFrames, writers and Spark sessions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_THREADS = 8

# Maximum open output files per task. A task sorts its remaining rows only if it needs more files.
MAX_OPEN_FILES = 32
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet row group size, which limits how much each open file buffers.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def create_report_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small report DataFrame from local rows without running a Spark task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for Parquet that creates a ``_SUCCESS`` marker.

    Dictionary encoding is disabled for double columns, whose values rarely repeat. Zstandard is
    used because Snappy barely compresses most doubles.
    """
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer = writer.option("compression", "zstd")
    return writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in double_columns}
    )


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write Parquet partitioned by a low-cardinality column, without a shuffle or sort.

    Tuned for raw bars: their prices repeat, and Parquet v2 delta-encodes their increasing ids.
    """
    parquet_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.writer.version": "v2",
    }
    writer = df.write.options(compression="zstd", **parquet_options)
    with session_setting(df.sparkSession, MAX_OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
        writer.partitionBy(partition_column).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config within a ``with`` block. No-op if it already has that value."""
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
