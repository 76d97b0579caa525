"""Arrow UDFs that process a sorted partition sequentially."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from candlewick.functions.names import quote_columns

# Boolean column that marks the first row of each series or block.
RESTART = "_restart"

PREFETCH_BYTES = 128 * 1024 * 1024


def sorted_udf(
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Array]],
    input_cols: Sequence[str],
    result_type: StructType,
) -> Column:
    """Return a column computed by ``function``, which must yield one value per input row.

    Only ``input_cols`` are serialized to Python; all other columns stay in the JVM, regardless of
    type. Each value depends on the preceding rows, so the UDF is marked non-deterministic to
    prevent Spark from pushing filters below it.
    """

    def evaluate(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return function(
            prefetch_batches(
                pa.record_batch(list(arrays), input_cols) for arrays in columns
            )
        )

    return arrow_udf(evaluate, result_type).asNondeterministic()(
        *quote_columns(input_cols)
    )


def find_restart_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the indices of the rows that start a series or block."""
    return np.flatnonzero(batch[RESTART].to_numpy(zero_copy_only=False))


def rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into one table per series or block."""
    pending_slices = []
    for batch in batches:
        offset = 0
        for start in find_restart_indices(batch):
            if start or pending_slices:
                yield pa.Table.from_batches([*pending_slices, batch[offset:start]])
            pending_slices, offset = [], start
        pending_slices.append(batch[offset:])
    if pending_slices:
        yield pa.Table.from_batches(pending_slices)


def prefetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a bounded amount of input before yielding the first batch.

    Spark writes input until the socket buffer is full before it reads results. Some Linux kernels
    never recover a connection that is full in both directions, which would hang the task.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > PREFETCH_BYTES:
            break
    while buffer:
        yield buffer.popleft()
    yield from batches
