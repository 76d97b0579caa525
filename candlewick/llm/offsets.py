"""Skew-resistant prefix sums per key, over rows in a deterministic pseudo-random order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64

_HASH_BITS = 63
# Above the row level, each window partition sums at most 2 ** _FANOUT_BITS bucket totals.
_FANOUT_BITS = 12


def with_offsets(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    identity: Sequence[str],
    weight: Column,
    cells: int,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` within each key.

    Rows are ordered by a hash of ``identity``, then by ``identity`` itself. The leading hash bits
    split each key into at least ``cells`` buckets, which are summed in parallel and offset by a
    tree aggregation of their totals. The result is independent of ``cells`` and of partitioning.
    Keys and weights must not be null.
    """
    hashed = df.withColumns(
        {"_place": shiftrightunsigned(xxhash64(*identity), 1), "_weight": weight}
    )
    bucket_bits = (max(cells, 1) - 1).bit_length()
    summed = _with_prefix_sum(
        hashed, list(keys), _HASH_BITS, _HASH_BITS - bucket_bits, identity
    )
    return summed.select(*df.columns, col("_before").alias(output_col))


def _with_prefix_sum(
    df: DataFrame,
    keys: list[str],
    hash_bits: int,
    window_bits: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    partition_cols, base_offset = keys, lit(0)
    if hash_bits > window_bits:
        partition_cols = [*keys, "_cell"]
        base_offset = col("_start")
        df = df.withColumn("_cell", shiftright("_place", window_bits))
        bucket_totals = df.groupBy(*keys, col("_cell").alias("_place")).agg(
            F.sum("_weight").alias("_weight")
        )
        bucket_offsets = _with_prefix_sum(
            bucket_totals, keys, hash_bits - window_bits, _FANOUT_BITS
        ).select(*keys, col("_place").alias("_cell"), col("_before").alias("_start"))
        df = df.join(bucket_offsets, partition_cols)
    window = Window.partitionBy(*partition_cols).orderBy("_place", *tiebreakers)
    running_total = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("_before", base_offset + running_total - col("_weight"))
