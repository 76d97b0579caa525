"""Compute the start state of each block of a long series for a sequential fold step.

All blocks first run in parallel, each as if it began the series. If the step defines a merge
function, a prefix merge of the end states gives the start states and no further pass is needed.

Otherwise a block is *stale*, and is rerun, until its start state equals the previous block's end
state. Once no block is stale, every state is exact by induction from the first block. This
converges in a few passes for both moving and flat prices. When prices move, the effect of the start
state decays, so the end state is correct on the first pass. When prices are flat, blocks leave the
state unchanged, so consecutive flat blocks all receive the state that precedes them. A step with
neither property advances one block per pass, and each pass reads only the blocks due for a rerun.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, when

from candlewick.operators.lookup import join_lookup
from candlewick.operators.python_steps import START_STATE, PythonStepCall, input_columns
from candlewick.operators.steps import POSITION, FoldStep
from candlewick.scratch import checkpoint, stage

# After this many passes, stage the rows sorted by block so that later passes can skip most of them.
_MAX_UNSTAGED_PASSES = 2


def compute_start_states(
    rows: DataFrame, step: FoldStep, keys: Sequence[str], block_col: str
) -> DataFrame:
    """Return one row per key and block with its pickled ``START_STATE``."""
    call = PythonStepCall.of(step, tuple(keys))
    group_cols = [*keys, block_col]
    inputs = input_columns(step)
    input_df = rows.withColumns(inputs).select(*group_cols, POSITION, *inputs)
    schema = (
        input_df.select(*group_cols)
        .schema.add(START_STATE, "binary")
        .add("_end", "binary")
    )

    def run_blocks(blocks: DataFrame) -> DataFrame:
        def run_block(table: pa.Table) -> pa.Table:
            end_state = pa.array([call.end_state(table)])
            return table.select([*group_cols, START_STATE])[:1].append_column(
                "_end", end_state
            )

        return blocks.groupBy(*group_cols).applyInArrow(run_block, schema)

    def get_at_last_state_change(value: Column) -> Column:
        changes_state = ~col(START_STATE).eqNullSafe(col("_end"))
        window = Window.partitionBy(*keys).orderBy(block_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(when(changes_state, value), ignorenulls=True).over(preceding)

    states = run_blocks(input_df.withColumn(START_STATE, lit(None).cast("binary")))
    if step.merge:
        merge_prefixes = _make_prefix_merger(step.merge, block_col)
        return states.groupBy(*keys).applyInArrow(merge_prefixes, schema).drop("_end")
    is_due = is_stale = ~col(START_STATE).eqNullSafe(col("_handed"))
    for iteration in count():
        propagated = states.withColumn("_handed", get_at_last_state_change(col("_end")))
        states = checkpoint(propagated.withColumn("_due", is_due))
        starts = states.where("_due").select(
            *group_cols, col("_handed").alias(START_STATE)
        )
        first_due, last_due = starts.agg(F.min(block_col), F.max(block_col)).first()
        if first_due is None:
            return states.select(*group_cols, START_STATE)
        if iteration == _MAX_UNSTAGED_PASSES:
            input_df = stage(
                input_df.repartitionByRange(block_col, *keys).sortWithinPartitions(
                    block_col
                )
            )
        pending_df = input_df.where(col(block_col).between(first_due, last_due))
        unchanged = states.where(~col("_due")).select(*schema.names)
        states = unchanged.unionByName(
            run_blocks(join_lookup(pending_df, starts, group_cols, "inner"))
        )
        # After the first iteration, defer a block if its incoming state comes from a stale block.
        is_due = is_stale & ~get_at_last_state_change(is_stale).eqNullSafe(True)


def _make_prefix_merger(
    merge: Callable, block_col: str
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that sets each block's start state by merging all preceding end states."""

    def merge_states(earlier: object, later: object) -> object:
        if earlier is None or later is None or isinstance(earlier, Exception):
            return later if earlier is None else earlier
        try:
            return merge(earlier, later)
        except Exception as error:
            return RuntimeError(f"its states could not be merged: {error!r}")

    def merge_prefixes(table: pa.Table) -> pa.Table:
        table = table.sort_by(block_col)
        state = None
        starts = []
        for end_state in table["_end"].to_pylist():
            starts.append(pickle.dumps(state))
            state = merge_states(state, pickle.loads(end_state))
        return table.set_column(
            table.column_names.index(START_STATE), START_STATE, pa.array(starts)
        )

    return merge_prefixes
