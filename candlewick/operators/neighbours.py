"""K-nearest-neighbour join for low-dimensional points, without broadcasting either side.

A k-d tree fitted to a bounded sample partitions the space into cells with similar row counts. Each
probe first searches its own cell, which gives an upper bound on the search radius. A second pass
searches every other cell within that radius, so no neighbour is missed. Each task indexes its cell
with a local k-d tree in the same way.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import checkpoint

MAX_DEPTH = 16
SAMPLE_PER_CELL = 16
CELLS_PER_CORE = 4
MIN_CELL_ROWS = 2_000
MAX_CELL_ROWS = 250_000
LEAF_ROWS = 512
PROBE_BATCH_SIZE = 1024

# Points are offset by less than JITTER during routing so that duplicates can be split across cells.
# A cell is skipped if it could only improve a neighbour's distance by less than TIE_TOLERANCE.
JITTER = 1e-9
TIE_TOLERANCE = 1e-8


def nearest_neighbours(
    probes: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Find each probe's ``count`` nearest candidates that have a different owner.

    Both DataFrames need a unique ``id``, an ``owner`` and a ``point`` (an array of doubles of
    roughly unit scale). ``candidates`` is scanned several times. The result has ``id``, ``owner``,
    ``match_id``, ``match_owner``, the Euclidean ``distance``, and the 1-based rank ``place``.
    """
    num_rows = candidates.count()
    target_rows = num_rows / (
        candidates.sparkSession.sparkContext.defaultParallelism * CELLS_PER_CORE
    )
    cell_rows = min(max(target_rows, MIN_CELL_ROWS), MAX_CELL_ROWS)
    depth = min(_get_tree_depth(num_rows, cell_rows), MAX_DEPTH)
    num_shards = max(1, math.ceil(num_rows / 2**depth / MAX_CELL_ROWS))

    jitter = pmod(xxhash64("id"), lit(10**6)) * (JITTER / 10**6)
    probes = checkpoint(probes.withColumns({"nudge": jitter, "reach": lit(0.0)}))
    candidates = candidates.withColumns({"nudge": jitter, "reach": lit(0.0)})
    fraction = min(
        1.0, max(SAMPLE_PER_CELL * 2**depth, MIN_CELL_ROWS) / max(num_rows, 1)
    )
    sample = (
        candidates.select("point", "nudge").sample(fraction=fraction, seed=0).toArrow()
    )
    cells = KdTree.fit(_to_jittered_points(sample), depth)

    shard = pmod(F.hash("id"), lit(num_shards))
    by_cell = (
        _assign_cells(candidates, cells)
        .withColumn("shard", shard)
        .groupBy("cell", "shard")
    )
    schema = probes.select(
        "id", "owner", col("id").alias("match_id"), col("owner").alias("match_owner")
    ).schema.add("distance", "double")

    def search(routed_df: DataFrame) -> DataFrame:
        routed_df = routed_df.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        grouped = checkpoint(routed_df).groupBy("cell", "shard").cogroup(by_cell)
        return grouped.applyInArrow(
            lambda left, right: _search_cell(left, right, count), schema
        )

    local_probes = _assign_cells(probes, cells).withColumn("reach", lit(math.inf))
    local_matches = checkpoint(_select_top_matches(search(local_probes), count))
    bounds = local_matches.where(col("place") == count).select("id", "distance")
    radius = greatest(
        coalesce(col("distance") - TIE_TOLERANCE, lit(math.inf)), lit(0.0)
    )
    bounded = local_probes.withColumnRenamed("cell", "home").join(bounds, "id", "left")
    remote_probes = _route_to_cells(bounded.withColumn("reach", radius), cells).where(
        "cell != home"
    )
    return _select_top_matches(
        local_matches.drop("place").unionByName(search(remote_probes)), count
    )


@dataclass(frozen=True)
class KdTree:
    """A full binary tree of median splits; node ``n`` has the children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build ``depth`` levels, each splitting at the median of the highest-variance axis."""
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.zeros(2**depth)
        subsets = {1: points}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                thresholds[node] = np.median(subset[:, axes[node]])
            right = subset[:, axes[node]] > thresholds[node]
            subsets[2 * node], subsets[2 * node + 1] = subset[~right], subset[right]
        return cls(axes, thresholds, depth)

    def route(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf within radius ``reach`` (one leaf if zero)."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            signed_distance = points[index, self.axes[node]] - self.cuts[node]
            left = signed_distance <= reach[index]
            right = signed_distance > -reach[index]
            index = np.concatenate([index[left], index[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        return index, node


def _get_tree_depth(rows: int, leaf_rows: float) -> int:
    return math.ceil(math.log2(max(rows / leaf_rows, 1)))


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "match_id"))
    return matches.withColumn("place", rank).where(col("place") <= count)


def _assign_cells(points: DataFrame, cells: KdTree) -> DataFrame:
    """Assign each point to its cell, like ``_route_to_cells`` with a zero radius.

    Runs in the JVM because it is applied to every candidate.
    """
    axes = from_json(lit(json.dumps(cells.axes.tolist())), "array<int>")
    thresholds = from_json(lit(json.dumps(cells.cuts.tolist())), "array<double>")
    node = col("cell")
    points = points.withColumn("cell", lit(1))
    right = col("point")[axes[node]] + col("nudge") > thresholds[node]
    for _ in range(cells.depth):
        points = points.withColumn("cell", 2 * node + right.cast("int"))
    return points.withColumn("cell", node.cast("long"))


def _route_to_cells(points: DataFrame, cells: KdTree) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            index, cell = cells.route(
                _to_jittered_points(batch), batch["reach"].to_numpy()
            )
            yield batch.take(index).append_column("cell", pa.array(cell))

    return points.mapInArrow(
        route_batches, points.withColumn("cell", lit(0).cast("long")).schema
    )


def _to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    if not rows.num_rows:
        return np.zeros((0, 1))
    return pc.list_flatten(rows["point"]).to_numpy().reshape(rows.num_rows, -1)


def _to_jittered_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _to_point_matrix(rows) + rows["nudge"].to_numpy()[:, None]


def _group_by_leaf(index: np.ndarray, leaf: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaf, kind="stable")
    leaves, starts = np.unique(leaf[order], return_index=True)
    return dict(zip(leaves, np.split(index[order], starts[1:])))


def _search_cell(probes: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Search one cell: each probe's own leaf to bound the radius, then all leaves within it."""
    probe_idx = np.zeros(0, dtype=int)
    match_idx = np.zeros(0, dtype=int)
    distance = np.zeros(0)
    if probes.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        cell = _Cell(probes, candidates, count)
        bound = cell.nearest(np.zeros(probes.num_rows))[1].max(axis=1)
        radius = np.minimum(
            probes["reach"].to_numpy(), np.maximum(bound - TIE_TOLERANCE, 0)
        )
        matches, distances = cell.nearest(radius)
        probe_idx, slot = np.nonzero(np.isfinite(distances))
        match_idx = matches[probe_idx, slot]
        distance = distances[probe_idx, slot]
    return pa.table(
        {
            "id": probes["id"].take(probe_idx),
            "owner": probes["owner"].take(probe_idx),
            "match_id": candidates["id"].take(match_idx),
            "match_owner": candidates["owner"].take(match_idx),
            "distance": distance,
        }
    )


class _Cell:
    """The probes and candidates of one task, with the candidates indexed by a local k-d tree."""

    def __init__(self, probes: pa.Table, candidates: pa.Table, count: int):
        self._count = count
        self._asking = _to_point_matrix(probes)
        self._held = _to_point_matrix(candidates)
        self._routed_probes = _to_jittered_points(probes)
        owners = pc.unique(probes["owner"])
        self._probe_owner, self._held_owner = (
            pc.index_in(table["owner"], owners).fill_null(-1).to_numpy()
            for table in (probes, candidates)
        )
        jittered = _to_jittered_points(candidates)
        self._splits = KdTree.fit(jittered, _get_tree_depth(len(jittered), LEAF_ROWS))
        self._leaves = _group_by_leaf(
            *self._splits.route(jittered, np.zeros(len(jittered)))
        )

    def nearest(self, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's nearest matches and distances among leaves within radius ``reach``.

        Unfilled slots have infinite distance.
        """
        matches = np.zeros((len(reach), self._count), dtype=int)
        distances = np.full(matches.shape, np.inf)
        for leaf, probe_idx in _group_by_leaf(
            *self._splits.route(self._routed_probes, reach)
        ).items():
            candidate_idx = self._leaves.get(leaf, np.zeros(0, dtype=int))
            for batch in np.array_split(
                probe_idx, math.ceil(len(probe_idx) / PROBE_BATCH_SIZE)
            ):
                deltas = self._asking[batch, None] - self._held[candidate_idx]
                leaf_dists = np.sqrt(np.einsum("pcd,pcd->pc", deltas, deltas))
                leaf_dists[
                    self._probe_owner[batch, None] == self._held_owner[candidate_idx]
                ] = np.inf
                merged_dists = np.hstack([distances[batch], leaf_dists])
                merged_idx = np.hstack(
                    [matches[batch], np.broadcast_to(candidate_idx, leaf_dists.shape)]
                )
                top_k = np.argpartition(merged_dists, self._count - 1, axis=1)[
                    :, : self._count
                ]
                distances[batch] = np.take_along_axis(merged_dists, top_k, axis=1)
                matches[batch] = np.take_along_axis(merged_idx, top_k, axis=1)
        return matches, distances
