"""Tests for the embedding similarity join, checked against a brute-force comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from candlewick.frames import create_report_frame
from candlewick.llm.embedding_dedup import assign_cells, group_similar_embeddings
from tests.llm.corpus import groups_by_brute_force

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def collect_dedup_results(spark, rows, **options) -> list[tuple]:
    conflicting_cols = dict.fromkeys(
        ["node", "vector", "bucket", "n_links", "kept"], lit("x")
    )
    groups_df = group_similar_embeddings(
        create_report_frame(spark, rows, EMBEDDING_SCHEMA).withColumns(
            conflicting_cols
        ),
        **options,
    )
    return [tuple(row) for row in groups_df.orderBy("vec_id").collect()]


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.99), (64, 0.95)])
def test_links_and_groups_match_brute_force(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))
    cluster_ids = np.concatenate([rng.integers(150, size=300), np.zeros(150, int)])
    vectors = centroids[cluster_ids] + 0.22 * rng.normal(size=(450, dimensions))
    vectors = np.concatenate(
        [vectors, vectors[:20], np.repeat(vectors[-1:], 30, axis=0)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = groups_by_brute_force(range(len(vectors)), lambda i, j: adjacency[i, j])
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]
    rows = enumerate(vectors.tolist())
    assert (
        collect_dedup_results(spark, rows, min_cosine=min_cosine, cell_rows=12)
        == expected
    )


def test_replication_factor_is_small_in_low_dimensions():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert len(assign_cells(points, points[:50], radius=0.02).values) < 1.5 * len(
        points
    )


def test_uniform_high_dimensional_vectors_are_assigned_to_few_cells():
    points = np.random.default_rng(0).normal(size=(2500, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assignments = assign_cells(points[2000:], points[:2000], radius=math.sqrt(0.1))
    assert len(assignments.values) < 0.08 * 2000 * len(assignments)


@pytest.mark.parametrize("share_on_the_left", [0.01, 0.3, 0.5, 0.7, 0.99])
def test_pair_at_max_distance_shares_a_cell_for_any_boundary_position(
    share_on_the_left,
):
    pivots = np.array([[-1.0, 0.0], [1.0, 0.0]])
    radius = 0.3
    pair = radius * np.array([[-share_on_the_left, 0.0], [1 - share_on_the_left, 0.0]])
    left, right = assign_cells(pair, pivots, radius).to_pylist()
    assert (left[0], right[0]) == (0, 1) and (1 in left or 0 in right)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows += [(22, [3.0, 4.0, 0.0]), (23, [4.0, 3.0]), (24, [4.0, -3.0])]
    assert collect_dedup_results(spark, rows, min_cosine=24 / 25 - 1e-12) == [
        (None, 4, 20, False),
        *((i, 0, i, True) for i in range(14)),
        (20, 4, 20, True),
        (20, 4, 20, True),
        (21, 4, 20, False),
        (22, 0, 22, True),
        (23, 4, 20, False),
        (24, 0, 24, True),
    ]


def test_cosine_threshold_is_evaluated_in_double_precision(spark):
    def make_vector(cosine: float, axis: int) -> list[float]:
        return [cosine, *(math.sqrt(1 - cosine**2) * (axis == i) for i in range(3))]

    above = make_vector(0.8 + 1e-12, 0)
    below = make_vector(0.8 - 1e-12, 1)
    at_threshold = [4.0, 0, 0, 3.0]
    vectors = [[1.0, 0, 0, 0], above, below, at_threshold]
    assert [
        row[1]
        for row in collect_dedup_results(spark, enumerate(vectors), min_cosine=0.8)
    ] == [2, 1, 0, 1]


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(spark, []) == []
