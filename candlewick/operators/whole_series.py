"""Ordered computation over series that each fit in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, first, lit, row_number

from candlewick.functions.names import quote_columns
from candlewick.operators.averages import Recurrence, as_recurrences, running_levels
from candlewick.operators.python_steps import PythonStepCall, input_columns
from candlewick.operators.sorted_udf import RESTART
from candlewick.operators.steps import (
    POSITION,
    ExponentialAverage,
    Layer,
    BoundedWindow,
    PythonStep,
    RunningAggregate,
    get_costliest_kind,
)


@dataclass(frozen=True)
class Series:
    """A DataFrame of ordered series, with per-series row numbers in the ``POSITION`` column.

    All window steps, and the exponential averages after them, share one shuffle by key and one sort.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Assign row numbers to series known to be short, such as those with one row per day.

        If the first row of a series already has a position, numbering continues from it.
        """
        series = cls(df, tuple(keys), tuple(order))
        position = row_number().over(series.window).cast("long")
        if POSITION in df.columns:
            expanding_window = series.window.rowsBetween(Window.unboundedPreceding, 0)
            position += coalesce(first(POSITION).over(expanding_window) - 1, lit(0))
        return replace(series, frame=df.withColumn(POSITION, position))

    @property
    def group(self) -> tuple[str, ...]:
        """The window partition columns."""
        return self.keys

    @property
    def window(self) -> WindowSpec:
        """The window spec, partitioned by ``group`` and sorted by ``order``."""
        return Window.partitionBy(*quote_columns(self.group)).orderBy(
            *quote_columns(self.order)
        )

    def add(self, *layers: Layer) -> Series:
        """Add or replace columns. Each layer may reference columns from earlier layers."""
        series = self
        for kind, layer_group in groupby(filter(None, layers), _get_execution_kind):
            if kind is BoundedWindow:
                series = series._add_windows(list(layer_group))
            elif kind is ExponentialAverage:
                for layer in layer_group:
                    series = series._add_averages(layer)
            else:
                for name, step in chain.from_iterable(
                    layer.items() for layer in layer_group
                ):
                    series = series._add_python(name, step)
        return series

    def drop(self, *names: str) -> Series:
        """Drop the named columns."""
        return replace(self, frame=self.frame.drop(*names))

    def where(self, condition: Column) -> Series:
        """Filter rows. This leaves gaps in positions, so only ``RunningAggregate`` steps may follow."""
        return replace(self, frame=self.frame.where(condition))

    def _add_windows(self, layers: Sequence[Layer]) -> Series:
        return replace(self, frame=self._windowed(self.frame, layers))

    def _add_averages(self, layer: Mapping[str, ExponentialAverage]) -> Series:
        recurrences, inputs = as_recurrences(layer)
        return self._after_python(
            self._averaged(self.frame.withColumns(inputs), recurrences)
        )

    def _add_python(self, name: str, step: PythonStep) -> Series:
        return self._after_python(self._called(self.frame, name, step))

    def _after_python(self, df: DataFrame) -> Series:
        """Order subsequent steps by ``POSITION`` so that tied rows keep a stable order."""
        return replace(self, frame=df, order=(POSITION,))

    def _windowed(self, df: DataFrame, layers: Sequence[Layer]) -> DataFrame:
        window = self.window
        for layer in layers:
            df = df.withColumns(
                {
                    name: step if isinstance(step, Column) else step.over(window)
                    for name, step in layer.items()
                }
            )
        return df

    def _averaged(self, df: DataFrame, recurrences: Sequence[Recurrence]) -> DataFrame:
        df = df.withColumn(RESTART, self._starts_averages)
        df = self._through_python(df, "_levels", partial(running_levels, recurrences))
        levels = {step.name: col("_levels")[step.name] for step in recurrences}
        return df.withColumns(levels).drop("_levels")

    @property
    def _starts_averages(self) -> Column:
        """True at position 1. A resumed series has no such row and starts from known levels."""
        return col(POSITION) == 1

    def _called(self, df: DataFrame, name: str, step: PythonStep) -> DataFrame:
        inputs = {**input_columns(step), RESTART: row_number().over(self.window) == 1}
        return self._through_python(
            df.withColumns(inputs), name, PythonStepCall.of(step, self.keys).column
        )

    def _through_python(
        self, df: DataFrame, name: str, function: Callable[[list[str]], Column]
    ) -> DataFrame:
        """Apply ``function`` to the columns of ``df`` that are not in ``self.frame``, then drop them."""
        base_cols = set(self.frame.columns)
        partition_cols = quote_columns(self.group)
        input_cols = [col_name for col_name in df.columns if col_name not in base_cols]
        # The window used to derive ``RESTART`` keeps each group in one partition, regardless of the
        # partition count. It usually leaves the rows in this order too, so Spark can skip the sort.
        sorted_df = df.sortWithinPartitions(*partition_cols, *quote_columns(self.order))
        return sorted_df.withColumn(name, function(input_cols)).drop(*input_cols)


def _get_execution_kind(layer: Layer) -> type:
    """Return the layer's execution kind, grouping all JVM-native steps under ``BoundedWindow``."""
    kind = get_costliest_kind(layer)
    return BoundedWindow if kind in (Column, RunningAggregate) else kind
