"""Compile a catalogue into layers of steps shared by its entries."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, create_map, lit, map_filter, when
from pyspark.sql.types import IntegralType, NumericType, StructType

from candlewick.functions.names import column
from candlewick.functions.numbers import finite_or_null
from candlewick.indicators.catalogue import Catalogue, Entry
from candlewick.indicators.history import History, StepNames
from candlewick.indicators.registry import BUILT_IN_FORMULAS, get_formula
from candlewick.operators.steps import (
    STEP_KINDS,
    Layer,
    BoundedWindow,
    RunningAggregate,
    get_costliest_kind,
)
from candlewick.operators.whole_series import Series

log = logging.getLogger(__name__)


class Calculation:
    """A catalogue resolved against a schema. Nothing is computed until it is added to a series.

    An entry with an unknown kind, a missing or invalid input, or an invalid parameter logs a
    warning and produces null outputs. With ``strict``, it raises instead.

    Attributes:
        layers: The helper columns that the entries need, in dependency order.
        outputs: The expression for each output column, in terms of the helper columns.
        skipped: The error message for each skipped entry, keyed by label.
        errors: For entries that can fail per series, the error message or null, keyed by label.
    """

    def __init__(self, catalogue: Catalogue, schema: StructType, strict: bool = False):
        self.outputs: dict[str, Column] = {}
        self.skipped: dict[str, str] = {}
        self.errors: dict[str, Column] = {}
        self._strict = strict
        self._schema = schema
        self._types = {field.name: field.dataType for field in schema}
        self._step_names = StepNames()
        self._needs: list[_PendingLayers] = []
        self._writers: dict[str, _PendingLayers] = {}
        self._inputs: dict[str, tuple[Column, _PendingLayers]] = {}
        for entry in catalogue:
            self._include(entry)
        self.layers = list(_merge_layers(self._needs))

    @property
    def helpers(self) -> list[str]:
        """The names of the helper columns."""
        return [name for layer in self.layers for name in layer]

    def add_to(self, series: Series, errors_column: str | None = None) -> Series:
        """Add the output columns and, optionally, a map column of errors keyed by entry label."""
        outputs = dict(self.outputs)
        if errors_column:
            pairs = [
                part
                for label, error in self.errors.items()
                for part in (lit(label), error)
            ]
            errors = create_map(*pairs).cast("map<string, string>")
            outputs[errors_column] = map_filter(
                errors, lambda _, error: error.isNotNull()
            )
        return series.add(*self.layers, outputs).drop(*self.helpers)

    def _include(self, entry: Entry) -> None:
        try:
            plan, expressions = self._express(entry)
        except Exception as error:
            if self._strict:
                raise
            log.warning("Indicator %s is left blank: %s", entry.label, error)
            self.skipped[entry.label] = str(error)
            null_value = lit(None).cast("double")
            plan, expressions = _PendingLayers([]), dict.fromkeys(
                entry.outputs.values(), null_value
            )
        self._needs.append(plan)
        for name, expression in expressions.items():
            self.outputs[name], self._writers[name] = expression, plan
            self._inputs.pop(name, None)
            self._types.pop(name, None)

    def _express(self, entry: Entry) -> tuple[_PendingLayers, dict[str, Column]]:
        formula = get_formula(entry.kind)
        if entry.kind in BUILT_IN_FORMULAS and (
            non_numeric := set(filter(self._is_raw, entry.inputs))
        ):
            raise ValueError(f"there is no numeric column {min(non_numeric)!r}")
        inputs, sources = zip(*(self._input(name) for name in entry.inputs))
        integer_inputs = {
            id(expression): column(name)
            for name, expression in zip(entry.inputs, inputs)
            if isinstance(self._types.get(name), IntegralType)
        }
        label = None if self._strict else entry.label
        history = History(self._step_names, entry.outputs, label, integer_inputs)
        results = formula(history, *inputs, **entry.params)

        expressions = {}
        for result, name in entry.outputs.items():
            if result not in results:
                raise ValueError(f"it has no output {result!r}")
            expressions[name] = results[result]
            if entry.warmup_rows:
                expressions[name] = when(
                    history.position > entry.warmup_rows, expressions[name]
                )
        if entry.kind not in BUILT_IN_FORMULAS:
            placeholders = {
                helper: column(name) if self._is_raw(name) else lit(None).cast("double")
                for name, source in zip(entry.inputs, sources)
                for helper in source.layers[0]
            }
            _validate_layers([placeholders, *history.layers, expressions], self._schema)
        if history.error is not None:
            self.errors[entry.label] = history.error
        return _PendingLayers(history.layers, sources), expressions

    def _input(self, name: str) -> tuple[Column, _PendingLayers]:
        """Resolve an input column, preferring earlier outputs. It is cleaned once and reused."""
        if name not in self._inputs:
            if name in self.outputs:
                expression = self.outputs[name]
                sources = [self._writers[name]]
            elif name in self._types:
                expression, sources = column(name), []
            else:
                raise ValueError(f"there is no column {name!r}")
            helper = f"_input_{len(self._needs)}"
            cleaned = expression if self._is_raw(name) else finite_or_null(expression)
            self._needs.append(_PendingLayers([{helper: cleaned}], sources))
            self._inputs[name] = col(helper), self._needs[-1]
        return self._inputs[name]

    def _is_raw(self, name: str) -> bool:
        """Return whether a column has a non-numeric type, such as date or string."""
        return name in self._types and not isinstance(self._types[name], NumericType)


@dataclass(eq=False)
class _PendingLayers:
    """An entry's unscheduled layers and the dependencies that must be scheduled before them."""

    layers: list[Layer]
    sources: Sequence[_PendingLayers] = field(default_factory=list)


def _validate_layers(layers: Sequence[Layer], schema: StructType) -> None:
    """Have Spark analyze an entry in isolation, so an invalid expression fails only that entry."""
    empty_df = (
        SparkSession.active().createDataFrame([], schema).withColumn("_alone", lit(0))
    )
    Series.of(empty_df, ["_alone"], ["_alone"]).add(*layers)


def _merge_layers(plans: Sequence[_PendingLayers]) -> Iterator[Layer]:
    """Merge the entries' layers, deferring expensive step kinds so that they can be batched."""
    while pending := [plan for plan in plans if plan.layers]:
        ready = [
            plan
            for plan in pending
            if not any(source.layers for source in plan.sources)
        ]
        ready_by_kind = {kind: [] for kind in STEP_KINDS}
        for plan in ready:
            ready_by_kind[get_costliest_kind(plan.layers[0])].append(plan)
        cheapest_kind = next(kind for kind in STEP_KINDS if ready_by_kind[kind])
        scheduled = ready_by_kind[cheapest_kind]
        if cheapest_kind is BoundedWindow and all(
            len(plan.layers) == 1 for plan in scheduled
        ):
            # No running aggregate depends on this layer, so both can share one window operator.
            scheduled += ready_by_kind[RunningAggregate]
        yield {
            name: step
            for plan in scheduled
            for name, step in plan.layers.pop(0).items()
        }
