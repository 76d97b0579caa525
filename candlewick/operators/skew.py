"""Detect heavy (skewed) keys with too many rows for one task, and split them from the light keys.

Sampling only selects a key's execution path. Both paths process every row and give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc, xxhash64

from candlewick.functions.names import quote_columns
from candlewick.scratch import checkpoint

# Session config that sets the maximum number of rows of a single key per task.
MAX_KEY_ROWS_SETTING = "spark.candlewick.maxKeyRows"

# If the config is unset, the limit is the row count per core, clamped to these bounds.
MIN_KEY_ROW_LIMIT = 100_000
MAX_KEY_ROW_LIMIT = 1_000_000

# Approximate maximum number of rows per task when repartitioning light keys.
TASK_ROWS = 500_000

MIN_BLOCK_ROWS = 4096
BLOCKS_PER_CORE = 4

# Expected sample count for a key at the lowest limit, which estimates its size to about 7 percent.
SAMPLE_HITS = 200
# One job collects the total and the largest keys. A second runs only if all those keys are heavy.
LARGEST_KEYS = 100

_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class SkewProfile:
    """Key size statistics for a DataFrame, estimated from a sample.

    ``heavy_hashes`` holds one 64-bit hash per key above ``limit``, or is ``None`` if there are no
    such keys. The limit is never below the square root of the row count, so there are at most that
    many hashes: 8 MB for a trillion rows, which is safe to broadcast.

    ``tasks`` is the number of tasks needed for the total row count, or 0 if one per core is enough.
    ``all_heavy`` indicates that rows with light keys have already been filtered out.
    """

    keys: tuple[str, ...]
    limit: int
    largest: int
    block_rows: int
    heavy_hashes: DataFrame | None
    tasks: int = 0
    all_heavy: bool = False

    def deal(self, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key, scaling the partition count with the row count to bound task size."""
        columns = quote_columns(keys)
        if not self.tasks:
            return frame.repartition(*columns)
        return frame.repartition(self.tasks, *columns)

    def split(self, frame: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the light-key rows and the heavy-key rows (``None`` if no key is heavy)."""
        if self.heavy_hashes is None:
            return frame, None
        if self.all_heavy:
            return frame.limit(0), frame
        hashes = broadcast(self.heavy_hashes)
        is_heavy = _key_hash(self.keys) == col(_KEY_HASH)
        return frame.join(hashes, is_heavy, "left_anti"), frame.join(
            hashes, is_heavy, "left_semi"
        )

    def routes(self) -> list[SkewProfile]:
        """Return profiles for separately read inputs: one for light keys, then one for any heavy keys."""
        if self.heavy_hashes is None:
            return [self]
        return [replace(self, heavy_hashes=None), replace(self, all_heavy=True)]


def measure_skew(
    keys_df: DataFrame,
    max_key_rows: int | None = None,
    *,
    counted_in: str | None = None,
) -> SkewProfile:
    """Estimate the key sizes in ``keys_df``, which must contain only the key columns.

    For pre-aggregated input, ``counted_in`` names one additional column holding the row counts.
    """
    spark = keys_df.sparkSession
    fixed_limit = max_key_rows or _get_configured_limit(spark)
    if counted_in:
        keys = tuple(keys_df.drop(counted_in).columns)
        hashed_df = keys_df.select(_key_hash(keys).alias(_KEY_HASH), counted_in)
        counts_df = hashed_df.rollup(_KEY_HASH).agg(F.sum(counted_in).alias("rows"))
    else:
        fraction = min(1.0, SAMPLE_HITS / (fixed_limit or MIN_KEY_ROW_LIMIT))
        keys = tuple(keys_df.columns)
        sample_df = keys_df.sample(fraction=fraction, seed=0)
        sample_df = sample_df.select(_key_hash(keys).alias(_KEY_HASH))
        counts_df = sample_df.rollup(_KEY_HASH).agg(
            ceil(count("*") / fraction).alias("rows")
        )
    key_sizes = dict(counts_df.orderBy(desc("rows")).take(LARGEST_KEYS))
    total_rows = key_sizes.pop(None, 0)
    largest = max(key_sizes.values(), default=0)

    limit, block_rows = _choose_limit_and_block_size(
        spark, total_rows, largest, fixed_limit
    )
    heavy_hashes = None
    if len(key_sizes) == LARGEST_KEYS - 1 and min(key_sizes.values()) > limit:
        heavy_hashes = checkpoint(
            counts_df.where(col("rows") > limit).select(_KEY_HASH).dropna()
        )
    elif largest > limit:
        values_sql = ", ".join(
            f"({key_hash:d}L)" for key_hash, size in key_sizes.items() if size > limit
        )
        heavy_hashes = spark.sql(f"VALUES {values_sql} AS heavy({_KEY_HASH})")
    return SkewProfile(
        keys,
        limit,
        largest,
        block_rows,
        heavy_hashes,
        _choose_task_count(spark, total_rows),
    )


def measure_single_key(frame: DataFrame) -> SkewProfile:
    """Profile a DataFrame as one group. Needs only a count, often available from file footers."""
    total_rows = frame.count()
    limit, block_rows = _choose_limit_and_block_size(
        frame.sparkSession,
        total_rows,
        total_rows,
        _get_configured_limit(frame.sparkSession),
    )
    return SkewProfile((), limit, total_rows, block_rows, None)


def _get_configured_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_KEY_ROWS_SETTING, "0"))


def _choose_limit_and_block_size(
    spark: SparkSession, rows: int, largest: int, fixed_limit: int
) -> tuple[int, int]:
    """Return the per-key row limit for a task and the block size for keys that exceed it."""
    cores = spark.sparkContext.defaultParallelism
    default_limit = min(max(rows // cores, MIN_KEY_ROW_LIMIT), MAX_KEY_ROW_LIMIT)
    limit = max(fixed_limit or default_limit, math.isqrt(rows))
    target_block_rows = max(
        largest // (cores * BLOCKS_PER_CORE), MIN_BLOCK_ROWS, math.isqrt(rows)
    )
    return limit, min(limit, target_block_rows)


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(rows / (cores * TASK_ROWS))
    return cores * tasks_per_core if tasks_per_core > 1 else 0


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*quote_columns(keys))
