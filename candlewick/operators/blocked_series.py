"""Ordered computation over series too long for one task, with the same results as for short ones.

A long series is split into fixed-size blocks that are processed in parallel. Only one summary row
per block is combined across the series. The block size is at least the square root of the row
count, so the number of summaries never exceeds the number of rows in a block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from candlewick.functions.names import quote_columns, column
from candlewick.operators.averages import (
    START_LEVELS,
    as_recurrences,
    compute_transfer_matrix,
    compute_block_start_levels,
)
from candlewick.operators.handover import compute_start_states
from candlewick.operators.lookup import join_lookup
from candlewick.operators.python_steps import ERROR_FIELD, START_STATE
from candlewick.operators.skew import SkewProfile
from candlewick.operators.steps import (
    POSITION,
    ExponentialAverage,
    FoldStep,
    Layer,
    PythonStep,
    RunningAggregate,
    get_window_extent,
)
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage

BLOCK = "_block"
LAST_BLOCK = "_last_block"


@dataclass(frozen=True)
class BlockedSeries(Series):
    """Long series split into blocks of consecutive positions.

    Block summaries are computed in a separate pass over only the columns they need. ``costly``
    marks a frame whose plan includes a Python UDF; it is staged before such a pass to avoid
    recomputation.
    """

    skew: SkewProfile
    costly: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], skew: SkewProfile
    ) -> BlockedSeries:
        """Number the rows with a distributed sort and assign them to blocks."""
        sort_columns = quote_columns([*keys, *order])
        sorted_df = stage(
            df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .withColumn("_range", spark_partition_id())
            .withColumn("_serial", monotonically_increasing_id()),
            "sorted",
        )
        min_position = (
            F.min(POSITION) if POSITION in df.columns else lit(None).cast("long")
        )
        partition_stats = sorted_df.groupBy(*quote_columns(keys), "_range").agg(
            count("*").alias("_rows"),
            F.min("_serial").alias("_first"),
            min_position.alias("_given"),
        )
        series_window = Window.partitionBy(*quote_columns(keys))
        start = coalesce(F.min("_given").over(series_window), lit(1))
        rows_before = F.sum("_rows").over(series_window.orderBy("_range")) - col(
            "_rows"
        )
        offsets = partition_stats.select(
            *quote_columns(keys),
            "_range",
            (start + rows_before - col("_first")).alias("_offset"),
            _block_of(start + F.sum("_rows").over(series_window) - 1, skew).alias(
                LAST_BLOCK
            ),
        )
        position = col("_serial") + col("_offset")
        numbered_df = (
            join_lookup(sorted_df, offsets, [*keys, "_range"])
            .withColumns({POSITION: position, BLOCK: _block_of(position, skew)})
            .drop("_range", "_serial", "_offset")
        )
        return cls(numbered_df, tuple(keys), (POSITION,), skew)

    @property
    def group(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK)

    def _add_windows(self, layers: Sequence[Layer]) -> BlockedSeries:
        """Add layers; ``BoundedWindow`` steps share one overlap up to each ``RunningAggregate``."""
        series, bounded = self, []
        for layer in layers:
            running = {
                name: step
                for name, step in layer.items()
                if isinstance(step, RunningAggregate)
            }
            bounded.append(
                {name: step for name, step in layer.items() if name not in running}
            )
            if running:
                series = series._rereadable()._add_nearby(bounded)._add_running(running)
                bounded = []
        return series._add_nearby(bounded)

    def _add_nearby(self, layers: Sequence[Layer]) -> BlockedSeries:
        result = self._overlapped(
            *get_window_extent(layers), lambda df: self._windowed(df, layers)
        )
        return replace(self, frame=result)

    def _add_running(self, layer: Mapping[str, RunningAggregate]) -> BlockedSeries:
        """Merge each block's local running aggregate with the aggregate of all preceding blocks."""
        carry_cols = {name: f"_carry_{index}" for index, name in enumerate(layer)}
        block_totals = self._grouped(self.frame).agg(
            *(step.summary().alias(carry_cols[name]) for name, step in layer.items())
        )
        preceding = self._blocks_in_order.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = block_totals.withColumns(
            {
                carry_cols[name]: layer[name]
                .aggregate(col(carry_cols[name]))
                .over(preceding)
                for name in layer
            }
        )
        merged = {
            name: step.merge(col(carry_cols[name]), step.over(self.window))
            for name, step in layer.items()
        }
        result = join_lookup(self.frame, prefix_totals, self.group).withColumns(merged)
        return replace(self, frame=result.drop(*carry_cols.values()))

    def _add_averages(self, layer: Mapping[str, ExponentialAverage]) -> BlockedSeries:
        """Add exponential averages, chaining transfer matrices to get each block's start levels."""
        recurrences, inputs = as_recurrences(layer)
        df = self._rereadable().frame.withColumns(inputs)
        group_cols = list(self.group)
        num_levels = len(recurrences)

        def summarize_block(block: pa.Table) -> pa.Table:
            matrix = compute_transfer_matrix(block.sort_by(POSITION), recurrences)
            return block.select(group_cols)[:1].append_column(
                START_LEVELS, pa.array([matrix.ravel()])
            )

        def chain_transfers(transfers: pa.Table) -> pa.Table:
            transfers = transfers.sort_by(BLOCK)
            matrices = np.stack(transfers[START_LEVELS].to_numpy()).reshape(
                -1, num_levels, num_levels + 1
            )
            levels = pa.array(list(compute_block_start_levels(matrices)))
            return transfers.select(group_cols).append_column(START_LEVELS, levels)

        schema = df.select(*group_cols).schema.add(
            START_LEVELS, ArrayType(DoubleType())
        )
        input_df = df.select(*quote_columns(group_cols), POSITION, *inputs)
        transfers = self._grouped(input_df).applyInArrow(summarize_block, schema)
        starts = transfers.groupBy(*quote_columns(self.keys)).applyInArrow(
            chain_transfers, schema
        )
        return self._after_python(
            self._averaged(join_lookup(df, starts, group_cols), recurrences)
        )

    def _add_python(self, name: str, step: PythonStep) -> BlockedSeries:
        if isinstance(step, FoldStep):
            df = self._rereadable().frame
            with_states = join_lookup(
                df, compute_start_states(df, step, self.keys, BLOCK), self.group
            )
            is_block_start = (col(POSITION) - 1) % self.skew.block_rows == 0
            state = when(is_block_start, col(START_STATE))
            result = self._called(
                with_states.withColumn(START_STATE, state), name, step
            )
        else:
            result = self._overlapped(
                step.lookback, 0, lambda df: self._called(df, name, step)
            )
        if step.label is None:
            return self._after_python(result)
        return replace(
            self, frame=self._spread_errors(stage(result, "called"), name), costly=False
        )

    @property
    def _starts_averages(self) -> Column:
        """True on the first row of each block.

        Using a window also keeps the block in one partition if Spark splits the upstream join.
        """
        return row_number().over(self.window) == 1

    def _after_python(self, df: DataFrame) -> BlockedSeries:
        return replace(self, frame=df, costly=True)

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.groupBy(*quote_columns(self.group))

    def _rereadable(self) -> BlockedSeries:
        if not self.costly:
            return self
        return replace(self, frame=stage(self.frame, "blocks"), costly=False)

    @property
    def _blocks_in_order(self) -> WindowSpec:
        return Window.partitionBy(*quote_columns(self.keys)).orderBy(BLOCK)

    def _overlapped(
        self, lookback: int, lookahead: int, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pad each block with rows from its neighbours, apply ``compute``, and drop the overlap."""
        if not lookback and not lookahead:
            return compute(self.frame)
        position = col(POSITION)
        first_target = greatest(_block_of(position - lookahead, self.skew), lit(0))
        last_target = least(_block_of(position + lookback, self.skew), col(LAST_BLOCK))
        padded_df = self.frame.withColumn(
            BLOCK, explode(sequence(first_target, last_target))
        )
        return compute(padded_df).where(col(BLOCK) == _block_of(position, self.skew))

    def _spread_errors(self, df: DataFrame, name: str) -> DataFrame:
        """Propagate an error in any block to all blocks of the same series."""
        errors = self._grouped(df).agg(F.min(column(name)[ERROR_FIELD]).alias("_error"))
        series_window = Window.partitionBy(*quote_columns(self.keys))
        errors = errors.withColumn("_error", F.min("_error").over(series_window))
        with_error = column(name).withField(ERROR_FIELD, col("_error"))
        return (
            join_lookup(df, errors, self.group)
            .withColumn(name, with_error)
            .drop("_error")
        )


def _block_of(position: Column, skew: SkewProfile) -> Column:
    return floor((position - 1) / skew.block_rows)
