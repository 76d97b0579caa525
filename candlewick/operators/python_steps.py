"""Apply a step's Python function to one series, or one block of a series, at a time."""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from candlewick.operators.sorted_udf import sorted_udf, rebatch_by_series
from candlewick.operators.steps import POSITION, FoldStep, PythonStep

log = logging.getLogger(__name__)

ERROR_FIELD = "error"
# Column holding the pickled initial state of a block's fold; absent or null at the start of a series.
# If the state could not be computed, it holds the pickled exception instead.
START_STATE = "_start_state"


def input_columns(step: PythonStep) -> dict[str, Column]:
    """Return the step's input expressions, keyed by the temporary column names that tasks read."""
    return {f"_python_input_{index}": expr for index, expr in enumerate(step.inputs)}


@dataclass(frozen=True)
class PythonStepCall:
    """Serializable form of a ``PythonStep`` that references its inputs by column name."""

    function: Callable
    inputs: tuple[str, ...]
    result: pa.StructType
    stateful: bool
    label: str | None
    keys: tuple[str, ...]

    @classmethod
    def of(cls, step: PythonStep, keys: tuple[str, ...]) -> PythonStepCall:
        """Build the call that is sent to executors for ``step``."""
        result_type = to_arrow_type(
            StructType.fromDDL(f"{step.fields}, {ERROR_FIELD} string")
        )
        input_cols = tuple(input_columns(step))
        return cls(
            step.function,
            input_cols,
            result_type,
            isinstance(step, FoldStep),
            step.label,
            keys,
        )

    def column(self, input_cols: Sequence[str]) -> Column:
        """Return the step's result column. Rows must be partitioned by series and sorted."""
        udf_cols = [*input_cols, *self.keys] if self.label else input_cols
        return sorted_udf(
            lambda batches: (
                self._run(table)[0] for table in rebatch_by_series(batches)
            ),
            udf_cols,
            from_arrow_type(self.result),
        )

    def end_state(self, table: pa.Table) -> bytes:
        """Run the step over ``table`` in position order and return the pickled final state."""
        return pickle.dumps(self._run(table.sort_by(POSITION))[1])

    def _run(self, table: pa.Table) -> tuple[pa.Array, object]:
        try:
            return self._evaluate(table)
        except Exception as error:
            if self.label is None:
                raise
            series_key = [table[key][0].as_py() for key in self.keys]
            log.warning(
                "Indicator %s failed for series %s: %r", self.label, series_key, error
            )
            error_struct = pa.scalar({ERROR_FIELD: repr(error)}, self.result)
            return pa.repeat(error_struct, table.num_rows), None

    def _evaluate(self, table: pa.Table) -> tuple[pa.Array, object]:
        nullable_int_mapper = {pa.int64(): pd.Int64Dtype()}.get
        inputs = [
            table[name].to_pandas(types_mapper=nullable_int_mapper).copy()
            for name in self.inputs
        ]
        if self.stateful:
            pickled_state = (
                table[START_STATE][0].as_py()
                if START_STATE in table.column_names
                else None
            )
            if isinstance(
                state := pickle.loads(pickled_state) if pickled_state else None,
                Exception,
            ):
                raise state
            values, state = self.function(state, *inputs)
        else:
            values, state = self.function(*inputs), None
        *fields, error_field = self.result
        arrays = [
            pa.array(values[field.name], field.type, from_pandas=True)
            for field in fields
        ]
        arrays.append(pa.nulls(table.num_rows, error_field.type))
        return pa.StructArray.from_arrays(arrays, fields=list(self.result)), state
