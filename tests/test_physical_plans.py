"""Test the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import pytest

from candlewick import enrich
from candlewick.plans import features, indicators, market, signals
from candlewick.sources.tables import read_table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan: str, operator: str) -> int:
    return plan.count(f") {operator}\n")


def test_all_indicators_share_one_shuffle_one_sort_and_one_python_stage(plan_of):
    plan = plan_of(indicators.enrich_by_ticker)
    assert [count(plan, name) for name in ("Exchange", "Sort", "ArrowEvalPython")] == [
        1,
        1,
        1,
    ]


def test_cleaning_and_indicators_share_one_shuffle(plan_of):
    plan = plan_of(signals.overbought_oversold_screen)
    assert [count(plan, name) for name in ("Exchange", "Sort")] == [1, 1]
    assert "GreaterThan(low_price,0.0)" in plan


@pytest.mark.parametrize("query", [indicators.bollinger, signals.obv_divergences])
def test_window_indicators_avoid_python_udfs(plan_of, query):
    assert "Python" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [features.weekly_rsi_on_daily, features.enrich_weekly_bars]
)
def test_daily_and_weekly_series_use_one_shuffle(plan_of, query):
    assert count(plan_of(query), "Exchange") == 1


def test_unused_indicators_and_columns_are_pruned(plan_of):
    def select_roc(spark, folder):
        return enrich(read_table(spark, folder, "price_bars")).select("roc_12d")

    plan = plan_of(select_roc)
    assert "Python" not in plan
    assert "ReadSchema: struct<bar_id:bigint,ticker:string,close_price:double>" in plan


def test_daily_top_ten_applies_partial_limit_before_shuffle(plan_of):
    assert "10, Partial" in plan_of(market.momentum_leaders)


@pytest.mark.parametrize(
    "query",
    [
        market.correlated_peers,
        features.trades_with_indicators,
        features.relative_strength,
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan_of, query):
    plan = plan_of(query)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
