"""Test built-in queries that have exact results against their reference SQL."""

from __future__ import annotations

import pytest

from candlewick.plans import (
    market,
    signals,
)
from candlewick.plans.sql import load_statement
from tests.compare import assert_same_rows, run_sql

CROSS_TICKER_QUERIES = [
    market.momentum_leaders,
    market.momentum_portfolios,
    market.cross_section_scores,
    market.sector_breadth,
    market.indicator_rank_power,
    market.correlated_peers,
    market.peer_clusters,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_query_matches_expected(query, spark, folder: str) -> int:
    expected = run_sql(load_statement(query.__name__), folder)
    assert_same_rows(query(spark, folder), expected)
    return expected.num_rows


@parametrize_queries(
    [
        signals.rsi_window_sweep,
        market.peer_clusters,
    ]
)
def test_query_matches_reference_sql_on_empty_tables(query, spark, empty_market):
    assert_query_matches_expected(query, spark, empty_market)
