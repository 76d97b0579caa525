"""File and path utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from candlewick.frames import parquet_writer

# Folders created by ``write_new_folder`` since this application started.
_created_paths: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Access errors raise instead of returning False."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """List the subfolders that contain a ``_SUCCESS`` marker, sorted by name."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, f"{folder}/*/_SUCCESS")
    ]


def write_new_folder(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a folder that must not exist yet, and read it back."""
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    _created_paths.add(qualify_path(spark, path))
    try:
        parquet_writer(df).parquet(path)
    except Exception:
        delete_created_folders(spark, [qualify_path(spark, path)])
        raise
    return spark.read.schema(df.schema).parquet(path)


def delete_created_folders(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete the given fully qualified paths, skipping any that this run did not create."""
    for path in _created_paths.intersection(paths):
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _created_paths.discard(path)


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield all files under a path or glob pattern, except hidden files Spark ignores."""
    for root in glob_paths(spark, pattern):
        fs, hadoop_path = resolve_hadoop_path(spark, root)
        listing = fs.listFiles(hadoop_path, True)
        while listing.hasNext():
            path = listing.next().getPath().toString()
            parts = path.removeprefix(root).split("/")
            if not any(
                part.startswith(("_", ".")) and "=" not in part for part in parts
            ):
                yield path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
