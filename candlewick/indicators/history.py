"""The interface that indicator formulas use to access preceding rows of a series."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import col

from candlewick.operators.steps import (
    POSITION,
    Layer,
    BoundedWindow,
    Step,
    get_costliest_kind,
)


class StepNames:
    """Assigns names to a catalogue's intermediate columns. Identical window steps share one."""

    def __init__(self) -> None:
        self._known: dict[object, tuple[str, Step]] = {}

    def of(self, step: Step) -> str:
        """Return the column name for a step, assigning one on first use."""
        key = id(step)
        if isinstance(step, BoundedWindow):
            parts = (
                id(part) if isinstance(part, Column) else part
                for part in vars(step).values()
            )
            key = (type(step), *parts)
        return self._known.setdefault(key, (f"_step_{len(self._known)}", step))[0]


class History:
    """Collects the steps required by one catalogue entry and assigns a column to each.

    Attributes:
        position: The 1-based row number within the series.
        label: The label under which Python errors are captured, or ``None`` to raise them.
        error: Set by formulas that can fail per series: the error message, or null on success.
    """

    def __init__(
        self,
        step_names: StepNames,
        wanted: Collection[str],
        label: str | None,
        integer_columns: Mapping[int, Column],
    ):
        self.position = col(POSITION)
        self.label = label
        self.error: Column | None = None
        self.layers: list[Layer] = []
        self._names = step_names
        self._wanted = wanted
        self._integers = integer_columns

    def take(self, step: Step) -> Column:
        """Register a step and return its result column."""
        return self.take_all(step)[0]

    def take_all(self, *steps: Step) -> list[Column]:
        """Register independent steps of one kind to be computed together; return their columns."""
        names = [self._names.of(step) for step in steps]
        layer = dict(zip(names, steps))
        get_costliest_kind(layer)
        self.layers.append(layer)
        return [col(name) for name in names]

    def wants(self, *outputs: str) -> bool:
        """Return whether the entry uses any of these outputs, so unused work can be skipped."""
        return any(output in self._wanted for output in outputs)

    def as_integer(self, value: Column) -> Column | None:
        """Return the original integer column for an input cast to double, if there is one."""
        return self._integers.get(id(value))


def check_row_counts(**counts: object) -> None:
    """Raise ``ValueError`` unless every row count is a positive integer."""
    for name, count in counts.items():
        if not isinstance(count, Integral) or count < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {count!r}"
            )
