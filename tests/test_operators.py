"""Test ranks, connected components, nearest neighbours and tiled correlations against brute force."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import count
from pytest import approx

from candlewick.analysis.peers import find_correlated_pairs
from candlewick.frames import create_report_frame
from candlewick.operators import neighbours
from candlewick.operators.components import connected_components
from candlewick.operators.ranks import median_by_rank, rank_within
from candlewick.plans.sql import load_statement
from candlewick.sources.tables import SCHEMAS, read_table
from tests.builders import override_rows, frame, make_zigzag_bars
from tests.compare import assert_same_rows, run_sql


def test_ranks_and_medians_with_ties_and_nulls(spark, either_route):
    rng = random.Random(1)
    groups = {
        "large": [rng.choice([None, 7.0, 7.0, rng.random() * 9]) for _ in range(400)],
        "even": [4.0, 1.0, 2.0, 8.0],
        "odd": [3.0, None, 1.0, 2.0],
        "blank": [None] * 30,
    }
    rows = [(key, x) for key, members in groups.items() for x in members]
    input_df = create_report_frame(spark, rows, "key string, x double")
    ranked_df = rank_within(input_df, ["key"], {"rank": "x"}, {"n": count("x")})
    non_null_by_key = {
        key: [x for x in members if x is not None] for key, members in groups.items()
    }
    result = ranked_df.collect()
    assert len(result) == len(rows)
    for row in result:
        group_values = non_null_by_key[row.key]
        rank_bounds = row.x and (
            sum(x < row.x for x in group_values) + 1,
            sum(x <= row.x for x in group_values),
        )
        assert (row.rank, row.n) == (rank_bounds, len(group_values))
    medians = dict(
        ranked_df.groupBy("key").agg(median_by_rank("x", "rank", "n")).collect()
    )
    assert medians == {
        key: statistics.median(xs) if xs else None
        for key, xs in non_null_by_key.items()
    }


@pytest.mark.parametrize("partitions", [1, 8])
def test_connected_components_of_chain_star_and_triangle(spark, partitions):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 150))]
    edges += [(200, 201), (201, 200), (201, 202), (202, 200)]
    edges_df = create_report_frame(spark, edges, "a long, b long").repartition(
        partitions
    )
    expected = sorted({(node, node // 100 * 100) for edge in edges for node in edge})
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


@pytest.mark.parametrize("sharded", [False, True])
def test_nearest_neighbours_are_exact_with_duplicates_and_owner_skew(
    spark, monkeypatch, sharded
):
    if sharded:
        monkeypatch.setattr(neighbours, "MAX_DEPTH", 1)
        monkeypatch.setattr(neighbours, "MAX_CELL_ROWS", 1500)
    points = np.random.default_rng(4).normal(size=(9000, 4))
    points[::3] = 0.25
    owners = np.where(points[:, 0] < -0.2, 0, np.arange(len(points)) % 50)
    rows = list(zip(range(len(points)), owners, points.tolist()))
    candidates_df = create_report_frame(
        spark, rows, "id long, owner long, point array<double>"
    )
    result = neighbours.nearest_neighbours(
        candidates_df.where("id < 200"), candidates_df, 5
    ).toPandas()
    assert len(result) == 200 * 5
    for query_id, matches in result.sort_values("place").groupby("id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        expected_distances = np.sort(distances[owners != owners[query_id]])[:5]
        assert list(matches.distance) == approx(list(expected_distances), abs=1e-7)
        assert list(matches.distance) == approx(list(distances[matches.match_id]))
        assert (
            matches.match_id.is_unique
            and owners[query_id] not in owners[matches.match_id]
        )


def test_nearest_neighbours_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, "a", [0.0]), (2, "a", [1.0]), (3, "b", [5.0])]
    points_df = create_report_frame(
        spark, rows, "id long, owner string, point array<double>"
    )
    matches_df = neighbours.nearest_neighbours(points_df, points_df, 10).select(
        "id", "place", "match_id"
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]


def test_tiled_correlation_covers_each_pair_in_group_once(spark, data_root):
    folder = str(data_root / "sf0.01")
    bars_df, listings_df = (
        read_table(spark, folder, name) for name in ("price_bars", "listings")
    )
    expected = run_sql(load_statement("correlated_peers"), folder)
    assert_same_rows(
        find_correlated_pairs(bars_df, listings_df, tile_tickers=3), expected
    )


def test_excludes_pairs_with_zero_variance_on_overlapping_dates(spark):
    flat_end_bars = override_rows(
        make_zigzag_bars(200, "settled"), range(80, 201), close_price=100.1
    )
    flat_start_bars = override_rows(
        make_zigzag_bars(300, "waking"), range(201), close_price=100.1
    )[90:]
    bars_df = frame(
        spark,
        flat_end_bars
        + flat_start_bars
        + [bar | {"ticker": "twin"} for bar in flat_end_bars],
    )
    rows = [
        (n, ticker, None, None, 1)
        for n, ticker in enumerate(["settled", "waking", "twin"])
    ]
    listings_df = create_report_frame(spark, rows, SCHEMAS["listings"])
    pairs = find_correlated_pairs(bars_df, listings_df, min_correlation=-1.0).collect()
    assert [(pair.ticker_a, pair.ticker_b) for pair in pairs] == [("settled", "twin")]
