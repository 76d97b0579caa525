"""Read raw Parquet bar files written by upstream producers."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import LongType

from candlewick.files import iter_data_files, resolve_hadoop_path
from candlewick.frames import session_setting
from candlewick.functions.names import column, quote_column

# Sort keys that reproduce storage order: file path, then row index within the file.
FILE_ORDER = ("_file", "_row_in_file")

_PANDAS_INDEX = "__index_level_"
_NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
_setting_lock = threading.Lock()


def read_bars(
    spark: SparkSession, path: str, *, file_order: bool = False, recursive: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, merging schemas across files.

    Nanosecond timestamps, which pandas writes by default and Spark does not support, are truncated
    to microseconds. Such a column must use nanoseconds in every file that contains it. Unnamed
    pandas index columns are dropped.

    Args:
        spark: The Spark session.
        path: A path on any file system that Spark can read.
        file_order: Add the ``FILE_ORDER`` columns, for files whose row order defines time order.
        recursive: Read all subdirectories and disable partition discovery.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    with _setting_lock, session_setting(spark, _NANOSECONDS_SETTING, "true"):
        schema = reader.parquet(path, mergeSchema=True).schema
    bars = raw_bars = reader.schema(schema).parquet(path)
    if file_order:
        order_columns = (col("_metadata.file_path"), col("_metadata.row_index"))
        bars = bars.withColumns(dict(zip(FILE_ORDER, order_columns)))
    for name, tz_aware in _find_nanosecond_columns(raw_bars, path):
        bars = bars.withColumn(name, _from_nanoseconds(name, tz_aware))
    return bars.drop(*(name for name in bars.columns if name.startswith(_PANDAS_INDEX)))


def _find_nanosecond_columns(bars: DataFrame, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, tz_aware)`` for each long column stored as a nanosecond timestamp.

    The first file's footer is usually enough. For columns missing from it, a Spark query finds
    another file to inspect.
    """
    spark = bars.sparkSession
    parquet = spark._jvm.org.apache.parquet.hadoop
    unchecked_columns = {
        field.name for field in bars.schema if isinstance(field.dataType, LongType)
    }
    file_path = next(iter_data_files(spark, path), None)
    while unchecked_columns and file_path:
        unchecked_columns -= {
            name for name in unchecked_columns if f"/{name}=" in file_path
        }
        fs, hadoop_path = resolve_hadoop_path(spark, file_path)
        input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            file_schema = reader.getFileMetaData().getSchema()
        for name in [
            name for name in unchecked_columns if file_schema.containsField(name)
        ]:
            unchecked_columns.remove(name)
            logical_type = str(
                file_schema.getType(
                    file_schema.getFieldIndex(name)
                ).getLogicalTypeAnnotation()
            )
            if logical_type.startswith("TIMESTAMP(NANOS"):
                yield name, logical_type.endswith("true)")
        file_path = (
            _find_file_with_any_column(bars, unchecked_columns)
            if unchecked_columns
            else None
        )


def _find_file_with_any_column(bars: DataFrame, names: set[str]) -> str | None:
    paths_df = bars.where(coalesce(*map(column, names)).isNotNull()).select(
        "_metadata.file_path"
    )
    return next((unquote(row.file_path) for row in paths_df.take(1)), None)


def _from_nanoseconds(name: str, tz_aware: bool) -> Column:
    micros = f"{quote_column(name)} div 1000 - int({quote_column(name)} % 1000 < 0)"
    if tz_aware:
        return expr(f"timestamp_micros({micros})")
    return expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')")
