"""Parquet tables on a shared file system, for results too large for a relational database."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.files import (
    delete_created_folders,
    list_completed_writes,
    write_new_folder,
)
from candlewick.sinks.database import Database

_REPLACE, _APPEND = "replace", "append"


class FolderDatabase(Database):
    """Stores each table as a directory with one numbered subdirectory per load.

    A load is committed once Spark writes its ``_SUCCESS`` marker. The current table is the latest
    overwrite plus any subsequent appends. Files are never moved, so a failed load does not affect
    readers, and a table can be overwritten by a query that reads from it. The previous version is
    retained for in-flight readers. Older loads are deleted if this run created them;
    ``superseded`` lists the rest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def exists(self, table: str) -> bool:
        return bool(self._loads(table))

    def read(self, table: str) -> DataFrame:
        base_path, *append_paths = self.paths(table)
        base_df = self._spark.read.parquet(base_path)
        if not append_paths:
            return base_df
        return self._spark.read.schema(base_df.schema).parquet(base_path, *append_paths)

    def paths(self, table: str) -> list[str]:
        """List the Parquet directories of the current table version, for external readers."""
        versions = self._versions(table)
        if not versions:
            raise FileNotFoundError(f"There is no table {table} in {self._root}")
        return versions[-1]

    def superseded(self, table: str) -> list[str]:
        """List the directories eligible for expiry: those of all but the latest two versions."""
        return [
            load_path for version in self._versions(table)[:-2] for load_path in version
        ]

    def _write(self, df: DataFrame, table: str, append: bool) -> DataFrame:
        if append and (
            mismatched_columns := set(df.dtypes) - set(self.read(table).dtypes)
        ):
            raise ValueError(
                f"Table {table} lacks the columns {sorted(mismatched_columns)}"
            )
        sequence_numbers = [
            int(load_path.rpartition("/")[2].partition("-")[0])
            for load_path in self._loads(table)
        ]
        load_id = f"{max(sequence_numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"
        path = f"{self._root}/{table}/{load_id}-{_APPEND if append else _REPLACE}"
        written_df = write_new_folder(df, path)
        delete_created_folders(self._spark, self.superseded(table))
        return written_df

    def _versions(self, table: str) -> list[list[str]]:
        versions = []
        for load_path in self._loads(table):
            if load_path.endswith(_REPLACE) or not versions:
                versions.append([])
            versions[-1].append(load_path)
        return versions

    def _loads(self, table: str) -> list[str]:
        return list_completed_writes(self._spark, f"{self._root}/{table}")
