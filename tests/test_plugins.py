"""Tests for user-defined indicator plugins."""

from __future__ import annotations

import operator
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, dayofmonth

from candlewick import (
    Entry,
    enrich,
    register_class,
    register_formula,
    register_function,
    register_stateful,
)
from candlewick.indicators.catalogue import select_default_entries
from candlewick.indicators.enrich import report_failures
from candlewick.operators import handover
from candlewick.operators.skew import MAX_KEY_ROWS_SETTING
from candlewick.operators.steps import Rolling
from candlewick.plans.plugins import CloseMoves, parabolic_sar, running_total
from tests.builders import (
    override_rows,
    make_flat_bars,
    frame,
    null_rows,
    make_rising_bars,
    values,
    make_zigzag_bars,
)

MOVES_ENTRY = Entry(
    "moves", ["close_price"], {"change": "change", "logarithm": "logarithm"}
)


@pytest.fixture
def one_bad_close(spark):
    register_class("moves", CloseMoves, "change double, logarithm double", lookback=1)
    return frame(
        spark,
        make_rising_bars() + override_rows(make_zigzag_bars(), [38], close_price=0),
    )


def test_built_in_indicators_cannot_be_replaced():
    with pytest.raises(ValueError, match="built-in"):
        register_formula("rsi", lambda history, close: {"rsi": close})


def test_invalid_spark_formula_returns_nulls(spark, caplog):
    def invalid_formula(history, close):
        return {"out": history.take(Rolling(F.sum, array(close), 3))}

    register_formula("broken", invalid_formula)
    entry = Entry("broken", ["close_price"], {"out": "out"})
    assert (
        values(enrich(frame(spark, make_rising_bars(3)), [entry]))["out"] == [None] * 3
    )
    assert "broken (out)" in caplog.text


def test_pandas_function_with_lookback(spark, either_route):
    def rolling_median(close, window):
        return {"median": close.rolling(window, min_periods=1).median()}

    register_function(
        "median", rolling_median, "median double", lookback=lambda window: window - 1
    )
    entry = Entry("median", ["close_price"], {"median": "median"}, {"window": 15})
    result = values(enrich(frame(spark, make_rising_bars()), [entry], strict=True))
    assert result["median"] == [None] * 14 + list(range(108, 134))


@pytest.mark.parametrize("register", [register_function, register_class])
def test_registration_requires_lookback(register):
    with pytest.raises(TypeError, match="lookback"):
        register("whole", CloseMoves, "change double")
    with pytest.raises(ValueError, match="lookback"):
        register("whole", CloseMoves, "change double", lookback=None)


def test_invalid_computed_lookback_nulls_only_affected_entry(spark, either_route):
    register_function(
        "same", lambda close: {"same": close}, "same double", lambda: None
    )
    catalogue = [
        Entry("same", ["close_price"], {"same": "same"}),
        *select_default_entries("obv"),
    ]
    result = values(enrich(frame(spark, make_rising_bars(3)), catalogue))
    assert (result["same"], result["obv"]) == ([None] * 3, [1000, 2000, 3000])


def test_mergeable_state_is_exact_without_iterative_passes(
    spark, small_tasks, monkeypatch
):
    register_stateful(
        "total", running_total, "total long", operator.add, exact_integers=True
    )
    monkeypatch.setattr(handover, "checkpoint", None)
    bars_df = frame(
        spark,
        override_rows(
            override_rows(make_rising_bars(100), [1], volume=2**60 + 1),
            [2],
            volume=None,
        ),
    )
    result = values(
        enrich(bars_df, [Entry("total", ["volume"], {"total": "total"})], strict=True)
    )
    assert result["total"] == [2**60 + 1 + 1000 * max(row - 1, 0) for row in range(100)]


def test_state_merge_error_nulls_affected_series(spark, small_tasks):
    register_stateful(
        "total", running_total, "total long", operator.concat, exact_integers=True
    )
    entry = Entry("total", ["volume"], {"total": "total"})
    result = values(enrich(frame(spark, make_rising_bars(16)), [entry]))
    assert result["total"] == [None] * 16


def test_only_plugins_accept_date_and_string_inputs(spark):
    register_formula(
        "tag", lambda history, day, ticker: {"tag": concat(ticker, dayofmonth(day))}
    )
    catalogue = [
        Entry("tag", ["trading_date", "ticker"], {"tag": "tag"}),
        Entry("roc", ["ticker"], {"roc": "roc"}, {"window": 1}),
    ]
    result = values(enrich(frame(spark, make_rising_bars(2)), catalogue))
    assert (result["tag"], result["roc"]) == (["ramp1", "ramp2"], [None, None])


def test_stateful_function_with_unbounded_lookback(spark, either_route):
    def running_count(prior_count, close):
        prior_count = prior_count or 0
        return {
            "count": range(prior_count + 1, prior_count + len(close) + 1)
        }, prior_count + len(close)

    register_stateful("count", running_count, "count long")
    entry = Entry("count", ["close_price"], {"count": "count"})
    assert values(enrich(frame(spark, make_rising_bars(16)), [entry]))["count"] == list(
        range(1, 17)
    )


def test_long_constant_price_run_converges_in_few_passes(spark, setting, monkeypatch):
    register_stateful("sar", parabolic_sar, "sar double, trend int")
    params = {"step": 0.5, "max_step": 1.0}
    entry = Entry(
        "sar", ["high_price", "low_price"], {"sar": "sar", "trend": "trend"}, params
    )
    bars_df = frame(
        spark,
        make_zigzag_bars(100)
        + [bar | {"ticker": "zigzag"} for bar in make_flat_bars(4000)[100:]],
    )
    expected = values(enrich(bars_df, [entry]))

    checkpoint_spy = Mock(wraps=handover.checkpoint)
    monkeypatch.setattr(handover, "checkpoint", checkpoint_spy)
    setting(MAX_KEY_ROWS_SETTING, 100)
    assert values(enrich(bars_df, [entry])) == expected
    assert expected["trend"][-1] == -1
    assert checkpoint_spy.call_count <= 4


def test_plugin_error_nulls_all_outputs_of_affected_series(
    one_bad_close, either_route, caplog
):
    enriched_df = enrich(one_bad_close, [MOVES_ENTRY], errors_column="errors")
    result = values(enriched_df, order="ticker")
    assert null_rows(result["logarithm"]) == list(range(41, 81))
    assert len(null_rows(result["change"])) == 41
    assert report_failures(enriched_df, "errors")[MOVES_ENTRY.label].startswith(
        "40 rows"
    )
    assert "no logarithm" in caplog.text


def test_plugin_error_is_raised_in_strict_mode(one_bad_close):
    with pytest.raises(PythonException, match="no logarithm"):
        enrich(one_bad_close, [MOVES_ENTRY], strict=True).collect()


def test_class_plugin_calls_only_requested_output_methods(one_bad_close):
    entry = Entry("moves", ["close_price"], {"change": "change"})
    assert len(null_rows(values(enrich(one_bad_close, [entry]))["change"])) == 2


def test_output_length_mismatch_returns_nulls(spark):
    register_function(
        "stub", lambda close: {"stub": close[:2]}, "stub double", lookback=0
    )
    entry = Entry("stub", ["close_price"], {"stub": "stub"})
    assert (
        values(enrich(frame(spark, make_rising_bars(3)), [entry]))["stub"] == [None] * 3
    )
