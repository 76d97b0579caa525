"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory configured in ``spark.checkpoint.dir``. They are
deleted when Spark exits, or when the enclosing ``scratch_scope`` ends if there is one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from candlewick.files import resolve_hadoop_path, qualify_path
from candlewick.frames import parquet_writer, session_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    scratch_dir = f"{_shared_folder(spark)}/candlewick-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    _schedule_cleanup(spark, scratch_dir)
    return f"{scratch_dir}/{label}"


def stage(frame: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream reads benefit from column pruning.

    Its shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    spark = frame.sparkSession
    path = new_folder(spark, label)
    _append_parquet(frame, path)
    return spark.read.schema(frame.schema).parquet(path)


def stage_parts(
    spark: SparkSession, parts: Iterable[DataFrame], label: str
) -> DataFrame:
    """Materialize one or more DataFrames as a single Parquet dataset.

    Parts are written sequentially so that only one part's shuffle files are on disk at a time. If
    ``parts`` is a generator, any scratch data it creates is deleted after the last part is written.
    """
    path = new_folder(spark, label)
    with scratch_scope(spark):
        for part in parts:
            _append_parquet(part, path)
    return spark.read.schema(part.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Faster than ``stage`` if read in full."""
    _shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _schedule_cleanup(frame.sparkSession, _checkpoint_folder(checkpointed_df))
    return checkpointed_df


def checkpoint_bytes(checkpointed_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``checkpoint``."""
    fs, hadoop_path = resolve_hadoop_path(
        checkpointed_df.sparkSession, _checkpoint_folder(checkpointed_df)
    )
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the ``with`` block when it exits."""
    created_dirs: list[str] = []
    token = _scoped_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_dirs:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _append_parquet(frame: DataFrame, path: str) -> None:
    with session_setting(frame.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        parquet_writer(frame).parquet(path, mode="append", compression="zstd")


def _shared_folder(spark: SparkSession) -> str:
    """Return the unique checkpoint subdirectory that Spark assigns to this application."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir and sc.master.startswith("local"):
        sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="candlewick-"))
    elif not current_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return sc.getCheckpointDir()


def _checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def _schedule_cleanup(spark: SparkSession, path: str) -> None:
    """Register a directory for deletion. Only pass one that this module has just created."""
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(path)
    else:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
