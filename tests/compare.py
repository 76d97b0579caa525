"""Compare Spark results with expected rows, ignoring order and within floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.sources.tables import SCHEMAS

TOLERANCE = 1e-7


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the market data tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    The float tolerance is relative, and absolute below magnitude 1. Null and NaN are distinct.
    """
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not pa.types.is_nested(actual_col.type):
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            x, y = actual_col.to_numpy(), expected_col.to_numpy()
            matches = np.isclose(x, y, rtol=TOLERANCE, atol=TOLERANCE, equal_nan=True)
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = [
                x == y for x, y in zip(actual_col.to_pylist(), expected_col.to_pylist())
            ]
        mismatches = np.flatnonzero(np.logical_not(matches))
        assert not len(mismatches), (
            f"{name} differs on {len(mismatches)} rows: {actual_col[mismatches[0]]} is not {expected_col[mismatches[0]]} in "
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
