"""Step types that describe how a derived column depends on other rows in its series.

Each step declares its dependencies so that a long series can be split into blocks.
``BoundedWindow`` steps need a few rows from adjacent blocks, ``RunningAggregate`` and
``ExponentialAverage`` steps need a summary of every earlier block, and a ``FoldStep`` needs the
final state of the previous block.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lag,
    last,
    max_by,
    when,
)

# Column holding the 1-based row number within a series.
POSITION = "_position"


class BoundedWindow(ABC):
    """A step that depends on a fixed number of preceding and following rows."""

    @property
    @abstractmethod
    def reach(self) -> tuple[int, int]:
        """The number of preceding and following rows that the step reads."""

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Return the step as a window expression."""


@dataclass(frozen=True, eq=False)
class Shift(BoundedWindow):
    """A lag of ``rows`` rows, or a lead if ``rows`` is negative."""

    value: Column | str
    rows: int = 1

    @property
    def reach(self) -> tuple[int, int]:
        return max(self.rows, 0), max(-self.rows, 0)

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value, self.rows).over(window)


@dataclass(frozen=True, eq=False)
class Rolling(BoundedWindow):
    """A rolling aggregate over ``rows`` rows, ending ``back`` rows before the current row.

    If ``complete`` is true (the default), the result is null when any of those values is missing.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    rows: int
    back: int = 0
    complete: bool = True

    @property
    def reach(self) -> tuple[int, int]:
        return max(self.back + self.rows - 1, 0), max(-self.back, 0)

    def over(self, window: WindowSpec) -> Column:
        sliding_window = window.rowsBetween(1 - self.rows - self.back, -self.back)
        result = self.aggregate(self.value).over(sliding_window)
        if not self.complete:
            return result
        if self.back:
            return when(count(self.value).over(sliding_window) == self.rows, result)
        # Spark recomputes a sliding frame for every row but updates an expanding one incrementally.
        position = col(POSITION)
        expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
        last_null_position = F.max(
            when(isnull(self.value), position).otherwise(0)
        ).over(expanding_window)
        return when(position - last_null_position >= self.rows, result)


@dataclass(frozen=True, eq=False)
class ShiftedSum(BoundedWindow):
    """The sum of the lagged values at each of ``offsets``; null if any is missing."""

    value: Column | str
    offsets: range

    @property
    def reach(self) -> tuple[int, int]:
        return max(self.offsets), 0

    def over(self, window: WindowSpec) -> Column:
        first, *rest = (
            lag(self.value, offset).over(window) for offset in reversed(self.offsets)
        )
        return sum(rest, first)


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """A cumulative aggregate of non-null values, including the current row if ``inclusive``."""

    value: Column
    inclusive: bool = True

    @abstractmethod
    def aggregate(self, value: Column) -> Column:
        """Return the aggregate expression to apply over ordered rows."""

    @abstractmethod
    def merge(self, earlier: Column, later: Column) -> Column:
        """Merge the partial aggregates of two consecutive row ranges. Either may be null."""

    def summary(self) -> Column:
        """Return the aggregate for an entire block, whose rows may arrive in any order."""
        return self.aggregate(self.value)

    def over(self, window: WindowSpec) -> Column:
        """Return the step as a window expression."""
        expanding_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(expanding_window)


class RunningSum(RunningAggregate):
    """The cumulative sum."""

    def aggregate(self, value: Column) -> Column:
        return F.sum(value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return coalesce(earlier + later, earlier, later)


class RunningMax(RunningAggregate):
    """The cumulative maximum."""

    def aggregate(self, value: Column) -> Column:
        return F.max(value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return greatest(earlier, later)


class RunningLast(RunningAggregate):
    """The most recent non-null value (forward fill)."""

    def aggregate(self, value: Column) -> Column:
        return last(value, ignorenulls=True)

    def merge(self, earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)

    def summary(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(POSITION)))


@dataclass(frozen=True, eq=False)
class ExponentialAverage:
    """An exponential moving average: ``level = (1 - weight) * level + weight * value``.

    The level starts at 0 and is unchanged by rows with a missing value or weight. ``value`` may be
    an earlier average in the same layer. Where ``known`` is not null, it overrides the level.
    """

    value: Column | ExponentialAverage
    weight: Column | float
    known: Column | None = None


@dataclass(frozen=True, eq=False)
class PythonStep:
    """A Python function that receives ``inputs`` as pandas Series and produces a struct column.

    ``fields`` is the struct's schema in DDL; an ``error`` field is appended to it. If ``label`` is
    set, exceptions are logged with that label and only the failing series gets null outputs.
    """

    function: Callable
    inputs: Sequence[Column]
    fields: str
    label: str | None = None


@dataclass(frozen=True, eq=False)
class MapStep(PythonStep):
    """A stateless step that reads ``lookback`` preceding rows.

    ``function(*inputs)`` returns the output fields by name.
    """

    lookback: int = 0


@dataclass(frozen=True, eq=False)
class FoldStep(PythonStep):
    """A stateful step: ``function(state, *inputs)`` returns the fields by name and the final state.

    The state is ``None`` at the start of a series and must be small and picklable. If provided,
    ``merge`` combines the states of two consecutive row ranges that each started from ``None``.
    """

    merge: Callable[[object, object], object] | None = None


Step = Column | BoundedWindow | RunningAggregate | ExponentialAverage | PythonStep

# Mutually independent steps, keyed by output column. A layer may mix Column, BoundedWindow and
# RunningAggregate steps; ExponentialAverage and PythonStep cannot be mixed with any other kind.
Layer = Mapping[str, Step]

# Step kinds, ordered from cheapest to most expensive.
STEP_KINDS = (Column, BoundedWindow, RunningAggregate, ExponentialAverage, PythonStep)


def get_costliest_kind(layer: Layer) -> type:
    """Validate a layer and return its most expensive step kind."""
    kinds = [
        kind
        for kind in STEP_KINDS
        if any(isinstance(step, kind) for step in layer.values())
    ]
    if not all(isinstance(step, STEP_KINDS) for step in layer.values()):
        raise TypeError(f"Not all of {sorted(layer)} are columns or steps")
    if len(kinds) > 1 and kinds[-1] in (ExponentialAverage, PythonStep):
        raise TypeError(f"The steps {sorted(layer)} cannot be computed together")
    return kinds[-1]


def get_window_extent(layers: Sequence[Layer]) -> tuple[int, int]:
    """Return the total preceding and following rows needed by the layers' ``BoundedWindow`` steps."""
    preceding = following = 0
    for layer in layers:
        extents = [
            step.reach for step in layer.values() if isinstance(step, BoundedWindow)
        ]
        preceding += max((num_rows for num_rows, _ in extents), default=0)
        following += max((num_rows for _, num_rows in extents), default=0)
    return preceding, following
