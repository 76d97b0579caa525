"""Registry of the indicators available to catalogues, with four ways to register one.

Every registered indicator gets the catalogue's warm-up rule and failure isolation. Numeric inputs
are doubles with NaN and infinities replaced by null; dates, strings and other types pass through
unchanged. All four methods support block-wise execution, so they work at any series length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from candlewick.indicators import momentum, volatility, volume
from candlewick.indicators.history import History
from candlewick.operators.python_steps import ERROR_FIELD
from candlewick.operators.steps import FoldStep, MapStep, PythonStep

Formula = Callable[..., Mapping[str, Column]]
Lookback = int | Callable[..., int]

BUILT_IN_FORMULAS: Mapping[str, Formula] = {
    "rsi": momentum.rsi,
    "stochastic": momentum.stochastic,
    "williams_r": momentum.williams_r,
    "macd": momentum.macd,
    "roc": momentum.roc,
    "obv": volume.obv,
    "cmf": volume.cmf,
    "adi": volume.adi,
    "eom": volume.eom,
    "vwap": volume.vwap,
    "bollinger": volatility.bollinger,
    "atr": volatility.atr,
}

_registered_formulas: dict[str, Formula] = {}


def get_formula(kind: str) -> Formula:
    """Look up an indicator's formula by exact name."""
    formula = BUILT_IN_FORMULAS.get(kind) or _registered_formulas.get(kind)
    if formula is None:
        raise ValueError(f"no indicator is named {kind!r}")
    return formula


def register_formula(kind: str, formula: Formula) -> None:
    """Register an indicator written in Spark expressions, like the built-ins (the fastest option).

    ``formula(past, *inputs, **params)`` receives a ``History`` and returns its outputs by name.
    """
    if kind in BUILT_IN_FORMULAS:
        raise ValueError(f"{kind!r} is a built-in indicator and cannot be replaced")
    _registered_formulas[kind] = formula


def register_function(
    kind: str, function: Callable, outputs: str, lookback: Lookback
) -> None:
    """Register an indicator implemented as a pandas function.

    Args:
        kind: The indicator name used in catalogue entries.
        function: ``function(*inputs, **params)`` returns one value per row for each output.
        outputs: The output schema as a DDL string, such as ``"upper double, lower double"``.
        lookback: The number of preceding rows a value depends on, or a function that computes it
            from the parameters. For an unbounded lookback, use ``register_stateful``.
    """
    get_lookback = _normalise_lookback(lookback)

    def formula(past: History, *inputs: Column, **params) -> dict[str, Column]:
        bound_function = partial(function, **params)
        step = MapStep(
            bound_function, inputs, outputs, past.label, get_lookback(**params)
        )
        return _get_step_outputs(step, past)

    register_formula(kind, formula)


def register_class(
    kind: str, indicator: type, outputs: str, lookback: Lookback
) -> None:
    """Register an indicator class that takes pandas Series and has one method per output."""
    get_lookback = _normalise_lookback(lookback)

    def formula(past: History, *inputs: Column, **params) -> dict[str, Column]:
        fields = [
            field for field in StructType.fromDDL(outputs) if past.wants(field.name)
        ]
        methods = [field.name for field in fields]

        def evaluate(*series):
            instance = indicator(*series, **params)
            return {method: getattr(instance, method)() for method in methods}

        step = MapStep(
            evaluate,
            inputs,
            StructType(fields).toDDL(),
            past.label,
            get_lookback(**params),
        )
        return _get_step_outputs(step, past)

    register_formula(kind, formula)


def register_stateful(
    kind: str,
    function: Callable,
    outputs: str,
    merge: Callable[[object, object], object] | None = None,
    exact_integers: bool = False,
) -> None:
    """Register a path-dependent indicator that processes its series one segment at a time.

    Args:
        kind: The indicator name used in catalogue entries.
        function: ``function(state, *inputs, **params)`` returns the outputs by name and the state
            to pass to the next segment. The initial state is ``None``; subsequent states should
            be plain Python values.
        outputs: The output schema as a DDL string.
        merge: ``merge(earlier, later)`` combines the final states of two consecutive segments,
            each computed from ``None``. With it, a long series takes two passes. Without it,
            blocks are processed sequentially if the effect of the initial state never decays.
        exact_integers: Pass integer columns as pandas ``Int64`` instead of doubles.
    """

    def formula(past: History, *inputs: Column, **params) -> dict[str, Column]:
        if exact_integers:
            int_cols = map(past.as_integer, inputs)
            inputs = [
                x if raw is None else raw.cast("long")
                for x, raw in zip(inputs, int_cols)
            ]
        step = FoldStep(partial(function, **params), inputs, outputs, past.label, merge)
        return _get_step_outputs(step, past)

    register_formula(kind, formula)


def _normalise_lookback(lookback: Lookback) -> Callable[..., int]:
    """Wrap the lookback as a function of an entry's parameters. Constants are validated eagerly."""

    def get_lookback(**params) -> int:
        num_rows = lookback(**params) if callable(lookback) else lookback
        if not isinstance(num_rows, Integral) or num_rows < 0:
            raise ValueError(f"lookback must be a number of rows, not {num_rows!r}")
        return num_rows

    if not callable(lookback):
        get_lookback()
    return get_lookback


def _get_step_outputs(step: PythonStep, past: History) -> dict[str, Column]:
    result = past.take(step)
    past.error = result[ERROR_FIELD]
    names = StructType.fromDDL(step.fields).names
    return {name: when(past.error.isNull(), result[name]) for name in names}
