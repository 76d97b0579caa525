"""Common interface for enrichment job sinks: named tables with atomic writes."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

from candlewick.functions.names import column

log = logging.getLogger(__name__)

IfExists = Literal["replace", "append", "fail"]


class TableExists(RuntimeError):
    """Raised when trying to create a table that already exists."""


class Database(ABC):
    """Abstract base class for a collection of named tables."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def _write(self, df: DataFrame, table: str, append: bool) -> DataFrame:
        """Append to an existing table, or else create or overwrite it. Return the written rows."""

    def save(
        self,
        df: DataFrame,
        table: str,
        if_exists: IfExists = "replace",
        keep_nan: bool = False,
    ) -> DataFrame:
        """Write a DataFrame to a table and return the written rows without recomputing them.

        A missing table is created. For an existing table, ``if_exists`` selects whether to
        overwrite its data and schema, append to it, or raise ``TableExists``. If the write fails,
        the error is logged and re-raised, and readers still see the previous contents. NaN is
        written as null unless ``keep_nan`` is set.
        """
        if if_exists not in get_args(IfExists):
            raise ValueError(
                f"if_exists must be one of {get_args(IfExists)}, not {if_exists!r}"
            )
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
            raise ValueError(f"{table!r} is not a plain table name")
        try:
            keep_existing = if_exists != "replace" and self.exists(table)
            if keep_existing and if_exists == "fail":
                raise TableExists(f"Table {table} exists already")
            return self._write(
                df if keep_nan else nan_as_null(df), table, append=keep_existing
            )
        except Exception as error:
            log.error(
                "Could not save table %s: %s", table, str(error).partition("\n")[0]
            )
            raise


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns so that missing values are uniform."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: nanvl(column(name), lit(None)) for name in float_columns}
    )
