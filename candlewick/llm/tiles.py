"""Compare bucket members pairwise in tasks of bounded size, keeping only a spanning forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches

_TILE_PAIR_KEY = ("bucket", "tile", "guest_tile")


def build_tile_pairs(members: DataFrame, tile_rows: int) -> DataFrame:
    """Partition each ``bucket`` into tile pairs that cover every candidate pair exactly once.

    Resident rows (``visitor`` is false) are compared with all other rows. Visitor rows are
    probe-only and are never compared with each other. A bucket of up to ``tile_rows`` rows forms a
    single tile pair. A larger one is hashed by ``node`` into tiles of about that size, which are
    then paired, so no task holds an entire hot bucket.

    Each output partition holds complete, contiguous tile pairs, with left rows before right rows
    (``guest`` is true). Callers should compare left rows with right rows, and with each other if
    ``tile`` equals ``guest_tile``.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        count_if(~col("visitor")).alias("residents"),
        count_if("visitor").alias("visitors"),
    )
    large_buckets = bucket_sizes.where(
        col("residents") + col("visitors") > tile_rows
    ).select(
        "bucket",
        greatest(ceil(col("residents") / tile_rows), lit(1)).alias("resident_tiles"),
        ceil(col("visitors") / tile_rows).alias("visitor_tiles"),
    )
    resident_tiles = col("resident_tiles")
    visitor_tiles = col("visitor_tiles")
    is_small = resident_tiles.isNull()
    node_hash = xxhash64("node")
    tile_id = (
        when(is_small, 0)
        .when(col("visitor"), resident_tiles + pmod(node_hash, visitor_tiles))
        .otherwise(pmod(node_hash, resident_tiles))
    )
    pair_count = (
        when(is_small, 1)
        .when(col("visitor"), resident_tiles)
        .otherwise(resident_tiles + visitor_tiles)
    )
    replicated = join_lookup(members, large_buckets, ["bucket"]).select(
        *members.columns,
        tile_id.alias("own"),
        explode(sequence(lit(0), pair_count - 1)).alias("partner"),
    )
    tile_pairs = replicated.select(
        *(name for name in members.columns if name != "visitor"),
        least("own", "partner").alias("tile"),
        greatest("own", "partner").alias("guest_tile"),
        (col("visitor") | (col("own") > col("partner"))).alias("guest"),
    )
    return tile_pairs.repartition(*_TILE_PAIR_KEY).sortWithinPartitions(
        *_TILE_PAIR_KEY, "guest"
    )


def rebatch_by_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition from ``build_tile_pairs`` so that no tile pair spans two batches."""
    pending = None
    for batch in prefetch_batches(batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = _find_tile_pair_starts(pending)[-1]
        if last_start:
            yield pending[:last_start]
            pending = pending[last_start:]
    if pending is not None:
        yield pending


def get_tile_pair_layout(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each tile pair's start row, first right row, end row and whether it is a self-pair."""
    starts = _find_tile_pair_starts(batch)
    ends = np.append(starts[1:], len(batch))
    right_counts = np.add.reduceat(batch["guest"].cast(pa.int64()).to_numpy(), starts)
    is_self_pair = (
        batch["tile"].to_numpy()[starts] == batch["guest_tile"].to_numpy()[starts]
    )
    return starts, ends - right_counts, ends, is_self_pair


class SpanningForest:
    """Union-find over a batch's rows that accepts any number of edges, storing at most one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._names, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._names))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Connect each row in ``left_rows`` to the corresponding row in ``right_rows``."""
        roots = self._roots
        left = roots[self._node_of_row[left_rows]]
        right = roots[self._node_of_row[right_rows]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            left, right = roots[left], roots[right]
        self._roots = roots

    def roots(self) -> np.ndarray:
        """Return the smallest node in each row's connected component."""
        return self._names[self._roots[self._node_of_row]]


def _find_tile_pair_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = [batch[name].to_numpy() for name in _TILE_PAIR_KEY]
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.append(0, np.flatnonzero(key_changed) + 1)
