"""Test partition keys, row ordering, catalogues and failure isolation in ``enrich``."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from pytest import approx

from candlewick import Entry, default_catalogue, enrich, enrich_by_date, renamed
from candlewick.indicators.catalogue import INDICATOR_COLUMNS, select_default_entries
from tests.builders import (
    override_rows,
    frame,
    null_rows,
    make_rising_bars,
    values,
    make_zigzag_bars,
)
from tests.compare import assert_same_rows

SAMPLE_ENTRIES = select_default_entries("rsi_14d", "roc_12d", "obv")
TITLE_CASE_COLUMNS = (
    "bar_id",
    "Ticker",
    "TradingDate",
    "High",
    "Low",
    "Close",
    "Volume",
)


@pytest.fixture
def bars(spark):
    return frame(spark, make_zigzag_bars())


def test_table_without_ticker_is_treated_as_single_series(bars):
    assert_same_rows(
        enrich(bars.drop("ticker"), SAMPLE_ENTRIES),
        enrich(bars, SAMPLE_ENTRIES).drop("ticker"),
    )


def test_drops_null_keys_and_keeps_empty_string_keys(spark):
    bars = frame(spark, make_zigzag_bars(3, None) + make_zigzag_bars(2, ""))
    assert values(enrich(bars, SAMPLE_ENTRIES))["ticker"] == ["", ""]


def test_title_case_columns_are_recognised_and_ordered_by_date(bars):
    title_case_df = enrich(bars.toDF(*TITLE_CASE_COLUMNS).drop("bar_id"), strict=True)
    expected = enrich(bars).drop("bar_id")
    assert_same_rows(title_case_df.toDF(*expected.columns), expected)


def test_supports_dots_and_spaces_in_column_names(bars, either_route):
    renamed_df = bars.withColumnsRenamed(
        {"ticker": "the.key", "bar_id": "row no.", "close_price": "a.b"}
    )
    entry = Entry("rsi", ["a.b"], {"rsi": "r.s i"})
    result = enrich(renamed_df, [entry], key="the.key", order=["row no."], strict=True)
    expected = enrich(bars, select_default_entries("rsi_14d"))
    assert result.columns == [*renamed_df.columns, "r.s i"]
    assert_same_rows(result.toDF(*expected.columns), expected)


def test_requires_ordering_column(bars):
    with pytest.raises(ValueError, match="order"):
        enrich(bars.drop("bar_id", "trading_date"))


def test_date_order_can_override_arrival_order(spark, bars):
    reversed_df = frame(
        spark, override_rows(make_zigzag_bars(41), [41], trading_date=None)
    )
    reversed_df = reversed_df.withColumn("bar_id", -col("bar_id"))
    result = values(enrich_by_date(reversed_df, SAMPLE_ENTRIES), order="trading_date")
    assert result["obv"] == [*values(enrich(bars, SAMPLE_ENTRIES))["obv"], None]


def test_enrich_is_idempotent(bars):
    enriched = enrich(bars, SAMPLE_ENTRIES)
    assert_same_rows(enrich(enriched, SAMPLE_ENTRIES), enriched)


def test_downstream_filter_does_not_change_values(bars):
    enriched = enrich(bars, SAMPLE_ENTRIES)
    assert (
        values(enriched.where("bar_id > 30"))["rsi_14d"]
        == values(enriched)["rsi_14d"][30:]
    )


def test_outputs_can_be_renamed(bars):
    catalogue = renamed(
        default_catalogue(), {name: f"ta_{name}" for name in INDICATOR_COLUMNS}
    )
    assert enrich(bars, catalogue).columns[-17:] == [
        f"ta_{name}" for name in INDICATOR_COLUMNS
    ]


def test_overwritten_column_affects_only_later_entries(spark):
    def make_roc_entry(output_column: str) -> Entry:
        return Entry("roc", ["close_price"], {"roc": output_column}, {"window": 1})

    overwrite_entry = Entry("obv", ["close_price", "volume"], {"obv": "close_price"})
    result = values(
        enrich(
            frame(spark, make_rising_bars(3)),
            [make_roc_entry("before"), overwrite_entry, make_roc_entry("after")],
        )
    )
    assert result["before"] == approx([None, 100 / 101, 100 / 102])
    assert result["close_price"] == [1000, 2000, 3000]
    assert result["after"] == [None, 100, 50]


@pytest.mark.parametrize(
    ("params", "blanked"),
    [
        ({}, 0),
        ({"window": 3, "deviations": 5}, 4),
        ({"window": 3, "deviations": 5.0}, 2),
    ],
)
def test_warmup_rows_derive_from_largest_integer_param(params, blanked):
    assert (
        Entry("bollinger", ["close_price"], {"upper": "upper"}, params).warmup_rows
        == blanked
    )


@pytest.mark.parametrize(
    "entry",
    [
        Entry("tide", ["close_price"], {"tide": "failed"}),
        Entry("rsi", ["turnover"], {"rsi": "failed"}),
        Entry("rsi", ["ticker"], {"rsi": "failed"}),
        Entry("rsi", ["close_price", "volume"], {"rsi": "failed"}),
        Entry("rsi", ["close_price"], {"rsi": "failed"}, {"window": 0}),
        Entry("rsi", ["close_price"], {"rsi": "failed"}, {"span": 3}),
        Entry("rsi", ["close_price"], {"rsi": "failed", "signal": "also_failed"}),
    ],
)
def test_failing_entry_returns_nulls_without_affecting_others(bars, entry, caplog):
    result = values(enrich(bars, [entry, *select_default_entries("obv")]))
    assert len(null_rows(result["failed"])) == 40
    assert result["obv"][-1] == 6800
    assert entry.label in caplog.text
    with pytest.raises((TypeError, ValueError)):
        enrich(bars, [entry], strict=True)


@pytest.mark.parametrize(
    ("inputs", "outputs"), [("close", {"rsi": "rsi"}), (["close"], ["rsi"])]
)
def test_malformed_entry_raises_on_construction(inputs, outputs):
    with pytest.raises(ValueError):
        Entry("rsi", inputs, outputs)
