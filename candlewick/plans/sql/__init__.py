"""Unoptimized, row-by-row reference implementations of the queries in DuckDB SQL.

They define each query's expected output, and the tests compare the Spark results against them. A
``$name`` placeholder in a statement includes the file ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``name.sql`` and expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``name.sql``."""
    return re.sub(r"\$(\w+)", lambda match: load_statement(match[1]), sql)
