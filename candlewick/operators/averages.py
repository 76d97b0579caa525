"""Exponential averages over Arrow batches, since Spark has no window function for them.

Spark expressions supply each row's value and weight. The remaining first-order recurrence
``y[i] = decay[i] * y[i-1] + offset[i]`` is solved as a prefix scan (Blelloch, 1990). Because it is
linear, a block of rows can also be reduced to a transfer matrix from start levels to end levels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import DoubleType, StructField, StructType

from candlewick.operators.sorted_udf import find_restart_indices, sorted_udf
from candlewick.operators.steps import ExponentialAverage

# Optional array column with a block's start levels, which default to zero.
START_LEVELS = "_start_levels"
# Snap a level to its input within this relative tolerance, so a flat price has a MACD of exactly 0.
ROUNDING_TOLERANCE = 2e-15


@dataclass(frozen=True)
class Recurrence:
    """Executor-side form of an ``ExponentialAverage`` that references columns by name."""

    name: str
    value: str | None
    parent: int | None
    weight: str | float
    known: str | None

    def coefficients(self, batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
        """Return ``decay, gain, offset`` for ``y = decay * previous + gain * parent + offset``."""
        value = (
            _to_float_array(batch, self.value)
            if self.value
            else np.zeros(batch.num_rows)
        )
        weight = (
            _to_float_array(batch, self.weight)
            if isinstance(self.weight, str)
            else self.weight
        )
        is_valid = np.isfinite(value) & np.isfinite(weight)
        gain = np.where(is_valid, weight, 0.0)
        decay = 1.0 - gain
        offset = gain * np.where(is_valid, value, 0.0)
        if self.known:
            known = _to_float_array(batch, self.known)
            is_known = ~np.isnan(known)
            decay[is_known], gain[is_known], offset[is_known] = (
                0.0,
                0.0,
                known[is_known],
            )
        return decay, gain, offset


def as_recurrences(
    layer: Mapping[str, ExponentialAverage],
) -> tuple[list[Recurrence], dict[str, Column]]:
    """Convert a layer to recurrences and their named input columns, deduplicating shared inputs."""
    inputs: dict[int, tuple[str, Column]] = {}
    step_indices = {step: index for index, step in enumerate(layer.values())}

    def register(value):
        if not isinstance(value, Column):
            return value
        return inputs.setdefault(id(value), (f"_average_input_{len(inputs)}", value))[0]

    recurrences = []
    for name, step in layer.items():
        chained = isinstance(step.value, ExponentialAverage)
        value, parent = (
            (None, step_indices[step.value])
            if chained
            else (register(step.value), None)
        )
        recurrences.append(
            Recurrence(name, value, parent, register(step.weight), register(step.known))
        )
    return recurrences, dict(inputs.values())


def solve_linear_recurrence(decay: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i-1] + offset[i]`` along the first axis, starting from zero."""
    decay, level = decay.copy(), offset.copy()
    stride = 1
    while stride < len(level) and decay[stride:].any():
        level[stride:] += decay[stride:] * level[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return level


def running_levels(recurrences: Sequence[Recurrence], inputs: Sequence[str]) -> Column:
    """Return a struct column of the averages. Rows must be partitioned by series and sorted."""
    names = [recurrence.name for recurrence in recurrences]

    def compute_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        previous_levels = np.zeros(len(recurrences))
        for batch in batches:
            levels = _solve_batch_levels(batch, recurrences, previous_levels)
            previous_levels = [level[-1] for level in levels]
            yield pa.StructArray.from_arrays(levels, names)

    return_type = StructType([StructField(name, DoubleType()) for name in names])
    return sorted_udf(compute_averages, inputs, return_type)


def _solve_batch_levels(
    batch: pa.RecordBatch,
    recurrences: Sequence[Recurrence],
    previous_levels: Sequence[float],
) -> list[np.ndarray]:
    """Solve a batch that may span many series, resuming from the previous batch's end levels."""
    starts = find_restart_indices(batch)
    start_levels = _read_start_levels(batch, starts, len(recurrences))
    levels = []
    for index, recurrence in enumerate(recurrences):
        decay, gain, offset = recurrence.coefficients(batch)
        if recurrence.parent is None:
            value = _to_float_array(batch, recurrence.value)
        else:
            value = levels[recurrence.parent]
            offset += gain * value
        offset[starts] += decay[starts] * start_levels[:, index]
        decay[starts] = 0.0
        offset[0] += decay[0] * previous_levels[index]
        level = solve_linear_recurrence(decay, offset)
        levels.append(
            np.where(
                np.abs(level - value) <= ROUNDING_TOLERANCE * np.abs(level),
                value,
                level,
            )
        )
    return levels


def compute_transfer_matrix(
    block: pa.Table, recurrences: Sequence[Recurrence]
) -> np.ndarray:
    """Reduce a sorted block to the matrix ``M`` where ``end_levels = M @ [*start_levels, 1]``."""
    constant_index = len(recurrences)
    matrix = np.zeros((constant_index, constant_index + 1))
    all_responses: list[dict[int, np.ndarray]] = []
    for index, recurrence in enumerate(recurrences):
        decay, gain, offset = recurrence.coefficients(block)
        parent_responses = (
            {} if recurrence.parent is None else all_responses[recurrence.parent]
        )
        terms = {
            source: gain * response for source, response in parent_responses.items()
        }
        terms[constant_index] = terms.get(constant_index, 0.0) + offset
        responses = {
            source: solve_linear_recurrence(decay, term)
            for source, term in terms.items()
        }
        responses[index] = np.cumprod(decay)
        all_responses.append(responses)
        for source, response in responses.items():
            matrix[index, source] = response[-1]
    return matrix


def compute_block_start_levels(transfer_matrices: np.ndarray) -> np.ndarray:
    """Apply the transfer matrices in block order to get each block's start levels."""
    levels = np.zeros(transfer_matrices.shape[:2])
    for block, matrix in enumerate(transfer_matrices[:-1]):
        levels[block + 1] = matrix[:, :-1] @ levels[block] + matrix[:, -1]
    return levels


def _read_start_levels(
    batch: pa.RecordBatch, starts: np.ndarray, num_levels: int
) -> np.ndarray:
    if START_LEVELS not in batch.schema.names:
        return np.zeros((len(starts), num_levels))
    return batch[START_LEVELS].take(starts).flatten().to_numpy().reshape(-1, num_levels)


def _to_float_array(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False).astype(float, copy=False)
