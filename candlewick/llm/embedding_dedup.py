"""Deduplicate near-identical embeddings with an exact range join in a metric space.

On the unit sphere, a cosine similarity of at least ``c`` means a distance of at most
``sqrt(2 - 2c)``. Each vector is assigned to the Voronoi cell of its nearest pivot, its home cell.
Two vectors in different cells can match only if one is within half that distance of the cell
boundary, so only those vectors are replicated, and each cell is then joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from candlewick.functions.names import column
from candlewick.llm.batches import expand_ranges
from candlewick.llm.tiles import (
    SpanningForest,
    build_tile_pairs,
    get_tile_pair_layout,
    rebatch_by_tile_pair,
)
from candlewick.operators.components import connected_components
from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage

# Pivots are sent to every task, so their number is capped. Oversized cells are split into tiles.
MAX_PIVOTS = 2048

# These tolerances exceed the rounding error in double and single precision, respectively.
_ROUTING_TOLERANCE = 1e-6
_SCREENING_TOLERANCE = 1e-3
_BLOCK_ROWS = 256
_LINK_RESULT_SCHEMA = "node long, links long, root long"


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    embedding: str = "embedding",
    vec_id: str = "vec_id",
    cell_rows: int = 4096,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum id in the connected component) and ``kept`` (true for that id). The
    threshold is inclusive. Vectors that are null, empty or zero, or contain a null or non-finite
    element, are never linked, nor are vectors of different dimensions. Identical vectors, including
    duplicate rows, link to each other and are deduplicated before comparison. Rows with a null id
    are linked normally but never kept. Other columns are ignored; empty input gives empty output.

    ``cell_rows`` is the target cell size. Like the choice of pivots, it affects only performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    vector = column(embedding)
    hashed_df = vectors.select(
        column(vec_id).alias("vec_id"),
        vector.alias("vector"),
        _hash_vector(vector).alias("digest"),
    )
    distinct_vectors = hashed_df.dropna(subset="digest").groupBy("digest")
    distinct_vectors = distinct_vectors.agg(
        first("vector").alias("vector"),
        F.min("vec_id").alias("least"),
        F.count("*").alias("copies"),
    )
    distinct_vectors = stage(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), "classes"
    )

    radius = math.sqrt(2 - 2 * min_cosine)
    cells = _route_to_cells(
        col("vector"), _choose_pivots(distinct_vectors, cell_rows, min_cosine), radius
    )
    routed_df = stage(
        distinct_vectors.select("node", "vector", "copies", cells.alias("cells")),
        "routed",
    )
    home_cell = col("cells")[0]
    is_replica = col("place") > 0
    # Two vectors replicated to each other's cell are paired twice. The higher cell skips the pair.
    skipped_cells = when(~is_replica, F.filter("cells", lambda cell: cell < home_cell))
    members_df = routed_df.select(
        "*", posexplode("cells").alias("place", "cell")
    ).select(
        *("node", "vector", "copies"),
        (size("vector").cast("long") * MAX_PIVOTS + col("cell")).alias("bucket"),
        *(
            is_replica.alias("visitor"),
            home_cell.alias("home"),
            skipped_cells.alias("ceded"),
        ),
    )
    join_cells = partial(_join_cells, min_cosine=min_cosine)
    links_df = stage(
        build_tile_pairs(members_df, 4 * cell_rows).mapInArrow(
            join_cells, _LINK_RESULT_SCHEMA
        ),
        "links",
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(links_df.select("node", "root")).join(
        distinct_vectors, "node"
    )
    min_ids_df = components_df.groupBy("root").agg(F.min("least").alias("leader"))
    labels_df = join_lookup(components_df, min_ids_df, ["root"]).select(
        "node", "leader"
    )
    groups_df = distinct_vectors.join(link_counts_df, "node", "left").join(
        labels_df, "node", "left"
    )
    groups_df = groups_df.select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader", "least").alias("leader"),
    )
    component_id = coalesce("leader", "vec_id")
    return join_lookup(hashed_df.drop("vector"), groups_df, ["digest"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def assign_cells(points: np.ndarray, pivots: np.ndarray, radius: float) -> pa.ListArray:
    """Return each point's home cell, followed by the cells it must be replicated to.

    The segment between matching points in different cells crosses the plane halfway between their
    pivots, so by the triangle inequality their distances from that plane sum to at most ``radius``.
    One of the two is therefore within half the radius of it, and more distant points need no replica.
    """
    squared_norms = np.square(pivots).sum(axis=1)
    cell_ids, assignments = np.arange(len(pivots)), []
    for start in range(0, len(points), _BLOCK_ROWS):
        distance_scores = (
            squared_norms - 2 * points[start : start + _BLOCK_ROWS] @ pivots.T
        )
        home_cells = distance_scores.argmin(axis=1, keepdims=True)
        pivot_distances = np.sqrt(
            np.maximum(
                squared_norms[home_cells]
                + squared_norms
                - 2 * pivots[home_cells[:, 0]] @ pivots.T,
                0,
            )
        )
        margins = distance_scores - distance_scores.min(axis=1, keepdims=True)
        near_boundary = (margins <= radius * pivot_distances + _ROUTING_TOLERANCE) & (
            home_cells != cell_ids
        )
        assignments += [
            np.append(home_cell, cell_ids[mask])
            for home_cell, mask in zip(home_cells, near_boundary)
        ]
    return pa.array(assignments, pa.list_(pa.int32()))


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    return when(is_valid, array(*(xxhash64(lit(seed), vector) for seed in range(2))))


def _choose_pivots(
    distinct_vectors: DataFrame, cell_rows: int, min_cosine: float
) -> np.ndarray:
    """Randomly sample pivots from the distinct vectors, so that dense regions get more cells.

    Pivots similar to an earlier one are dropped, since a boundary among near-duplicates prunes no pairs.
    """
    count = distinct_vectors.count()
    num_pivots = min(count // cell_rows + 1, MAX_PIVOTS)
    sample_key = shiftrightunsigned(col("digest")[0], 11) / float(1 << 53)
    sample_df = (
        distinct_vectors.where(sample_key * count < 2 * num_pivots + 16)
        .orderBy(sample_key)
        .limit(num_pivots)
    )
    vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    pivots = _to_unit_vectors(vectors) if len(vectors) else np.zeros((1, 1))
    return pivots[~np.tril(pivots @ pivots.T >= min_cosine, -1).any(axis=1)]


def _route_to_cells(vector: Column, pivots: np.ndarray, radius: float) -> Column:
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in prefetch_batches(batches):
            # Truncating vectors to the pivot dimension never increases pairwise distances.
            points = _to_unit_vectors(vectors, pivots.shape[1])[:, : pivots.shape[1]]
            yield assign_cells(points, pivots, radius)

    return arrow_udf(route, "array<int>")(vector)


def _join_cells(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_tile_pair(batches):
        for start, right_start, end, self_join in zip(*get_tile_pair_layout(batch)):
            tile_pair = batch[start:end]
            nodes = tile_pair["node"].to_numpy()
            copies = tile_pair["copies"].to_numpy()
            link_counts = np.zeros_like(copies)
            forest = SpanningForest(nodes)
            vectors = _to_scaled_matrix(tile_pair["vector"])
            home_cells = tile_pair["home"].to_numpy()
            skip_mask = _build_cell_mask(tile_pair["ceded"][: right_start - start])
            for left, right in _find_similar_pairs(
                vectors, right_start - start, self_join, min_cosine
            ):
                keep_mask = ~skip_mask[left, home_cells[right]]
                left, right = left[keep_mask], right[keep_mask]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                forest.link(left, right)
            result = pa.record_batch(
                {"node": nodes, "links": link_counts, "root": forest.roots()}
            )
            yield result.filter(link_counts > 0)


def _build_cell_mask(cells: pa.ListArray) -> np.ndarray:
    """Build a boolean membership matrix with one row per list and one column per cell."""
    mask = np.zeros((len(cells), MAX_PIVOTS), bool)
    rows = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    mask[rows, cells.flatten().to_numpy()] = True
    return mask


def _find_similar_pairs(
    vectors: np.ndarray, num_left: int, self_join: bool, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Screen a tile pair for candidates in single precision, then verify them in double precision."""
    squared_norms = np.square(vectors).sum(axis=1)
    unit_vectors = (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)
    for start in range(0, num_left, _BLOCK_ROWS):
        right_start = start if self_join else num_left
        block = unit_vectors[start : min(start + _BLOCK_ROWS, num_left)]
        is_candidate = (
            block @ unit_vectors[right_start:].T >= min_cosine - _SCREENING_TOLERANCE
        )
        if self_join:
            is_candidate[np.tril_indices(len(block))] = False
        left_rows = start + np.flatnonzero(is_candidate.any(axis=1))
        right_rows = right_start + np.flatnonzero(is_candidate.any(axis=0))
        norm_products = np.sqrt(
            np.outer(squared_norms[left_rows], squared_norms[right_rows])
        )
        is_similar = (
            vectors[left_rows] @ vectors[right_rows].T / norm_products >= min_cosine
        )
        left, right = np.nonzero(is_similar & (left_rows[:, None] < right_rows))
        yield left_rows[left], right_rows[right]


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert vectors to rows of doubles, each scaled by a power of two so squares do not overflow."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), sizes.max(initial=min_width)))
    matrix[expand_ranges(np.zeros_like(sizes), sizes)] = vectors.flatten().cast(
        pa.float64(), False
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, min_width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
