"""Reference columns by their literal names, which may contain dots, spaces or backticks."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_column(name: str) -> str:
    """Quote a name with backticks so that Spark parses it as a single top-level column."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote each name so that Spark parses it as a single top-level column."""
    return [quote_column(name) for name in names]


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_column(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null."""
    return reduce(operator.and_, (column(name).isNotNull() for name in names))
