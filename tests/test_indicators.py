"""Test the default indicators on small series: known values, conventions and missing inputs."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pytest import approx

from candlewick import Entry, enrich
from candlewick.indicators.catalogue import INDICATOR_COLUMNS
from tests.builders import (
    override_rows,
    make_flat_bars,
    frame,
    null_rows,
    make_rising_bars,
    values,
    make_zigzag_bars,
)

# Per column: the first non-null row, then the value at row 40 of the ramp, flat and zigzag series.
EXPECTED_VALUES = {
    "rsi_14d": (14, 100, 100, 51.783461),
    "stochk_14d": (14, 94.117647, None, 58.333333),
    "stochd_14d": (16, 94.117647, None, 46.153846),
    "wr_14d": (14, -5.882353, None, -41.666667),
    "macd_12_26": (26, 6.386727, 0, 0.181880),
    "macds_9d": (34, 6.143887, 0, 0.178805),
    "macdh_12_26_9": (34, 0.242840, 0, 0.003075),
    "roc_12d": (13, 9.375, 0, 1.941748),
    "obv": (1, 40000, 4000, 6800),
    "cmf_20d": (20, 0.5, 0, 0.107689),
    "adi": (1, 20000, 0, 4624.285714),
    "eom_14d": (14, 400000, 0, 800000),
    "vwap_20d": (20, 129.833333, 50, 103.513619),
    "bbh_20d": (20, 142.032563, 50, 109.222659),
    "bbl_20d": (20, 118.967437, 50, 98.277341),
    "bbw_20d": (20, 17.674425, 0, 10.549705),
    "atr_14d": (14, 4, 0, 5.416069),
}

SERIES = {
    "ramp": make_rising_bars(),
    "flat": make_flat_bars(),
    "zigzag": make_zigzag_bars(),
    "short": make_zigzag_bars(5),
    "longer": make_zigzag_bars(60),
    "no volume": override_rows(make_zigzag_bars(), [21], volume=None),
    "zero volume": override_rows(make_zigzag_bars(), [21], volume=0),
    "huge volume": override_rows(make_rising_bars(), [1, 2, 3], volume=2**62 + 1)[:3]
    + override_rows(make_rising_bars(), [4, 5], volume=-(2**62))[3:],
    "null close": override_rows(make_zigzag_bars(), [21], close_price=None),
    "nan close": override_rows(make_zigzag_bars(), [21], close_price=math.nan),
    "infinite close": override_rows(make_zigzag_bars(), [21], close_price=math.inf),
    "zero close": override_rows(make_zigzag_bars(), [21], close_price=0),
    "no prices": override_rows(
        make_zigzag_bars(), [21], high_price=None, low_price=None
    ),
    "gaps": override_rows(
        make_zigzag_bars(120), [1, 2, 9, *range(40, 70), 75], close_price=None
    ),
    "extreme": override_rows(
        override_rows(make_zigzag_bars(), [3], close_price=1e308),
        [4],
        close_price=-1e308,
    ),
}


@pytest.fixture(scope="module")
def enriched(spark) -> dict[str, dict[str, list]]:
    bars = [bar | {"ticker": name} for name, series in SERIES.items() for bar in series]
    rows = (
        enrich(frame(spark, bars), strict=True).toArrow().sort_by("bar_id").to_pylist()
    )
    return {
        name: {
            column: [row[column] for row in rows if row["ticker"] == name]
            for column in rows[0]
        }
        for name in SERIES
    }


def null_rows_after_warmup(column: list) -> list[int]:
    return [row for row in null_rows(column) if row > 20]


def test_default_catalogue_column_names_and_order():
    assert INDICATOR_COLUMNS == tuple(EXPECTED_VALUES)


@pytest.mark.parametrize("column", EXPECTED_VALUES)
def test_known_values(enriched, column):
    first_row, *last_values = EXPECTED_VALUES[column]
    assert null_rows(enriched["zigzag"][column]) == list(range(1, first_row))
    for name, expected in zip(("ramp", "flat", "zigzag"), last_values):
        assert enriched[name][column][-1] == approx(expected, abs=1e-6)


@pytest.mark.parametrize("column", EXPECTED_VALUES)
def test_indicators_have_no_lookahead(enriched, column):
    assert enriched["longer"][column][:40] == approx(enriched["zigzag"][column])


@pytest.mark.parametrize("column", EXPECTED_VALUES)
@pytest.mark.parametrize("name", ["nan close", "infinite close"])
def test_nan_and_infinity_are_treated_as_null(enriched, name, column):
    assert enriched[name][column] == approx(enriched["null close"][column])


def test_constant_price_returns_exact_zeros(enriched):
    for name in ("macd_12_26", "macdh_12_26_9", "bbw_20d", "atr_14d"):
        assert set(enriched["flat"][name]) == {None, 0}


def test_short_series_populates_only_cumulative_indicators(enriched):
    populated = [
        name
        for name in EXPECTED_VALUES
        if any(value is not None for value in enriched["short"][name])
    ]
    assert populated == ["obv", "adi"]


def test_null_volume_propagates_to_rolling_windows_but_not_cumulative_sums(enriched):
    series = enriched["no volume"]
    assert [
        null_rows_after_warmup(series[name]) for name in ("obv", "adi", "eom_14d")
    ] == [[21]] * 3
    assert (
        null_rows_after_warmup(series["cmf_20d"])
        == null_rows_after_warmup(series["vwap_20d"])
        == list(range(21, 41))
    )


def test_null_close_propagates_to_windows_containing_it(enriched):
    series = enriched["null close"]
    assert null_rows_after_warmup(series["bbh_20d"]) == list(range(21, 41))
    assert null_rows_after_warmup(series["roc_12d"]) == [21, 33]
    assert null_rows_after_warmup(series["stochd_14d"]) == [21, 22, 23]
    assert null_rows(series["macd_12_26"]) == list(range(1, 27))
    assert null_rows_after_warmup(series["rsi_14d"]) == []


def test_division_by_zero_returns_null(enriched):
    assert null_rows_after_warmup(enriched["zero volume"]["eom_14d"]) == [21]
    assert null_rows_after_warmup(enriched["zero close"]["roc_12d"]) == [33]


def test_atr_stays_null_after_missing_true_range(enriched):
    assert null_rows_after_warmup(enriched["no prices"]["atr_14d"]) == list(
        range(21, 41)
    )


def test_obv_is_exact_and_null_only_on_overflow(enriched):
    assert enriched["huge volume"]["obv"][:5] == [
        2**62 + 1,
        None,
        None,
        None,
        2**62 + 3,
    ]


def test_macd_with_gaps_matches_pandas_ewm(enriched):
    def compute_ema(series: pd.Series, span: int) -> pd.Series:
        return series.ewm(span=span, min_periods=span, adjust=False).mean()

    series = pd.DataFrame(enriched["gaps"])
    macd_line = compute_ema(series["close_price"], 12) - compute_ema(
        series["close_price"], 26
    )
    assert list(series["macd_12_26"]) == approx(list(macd_line), nan_ok=True)
    assert list(series["macds_9d"]) == approx(
        list(compute_ema(macd_line, 9)), nan_ok=True
    )


def test_non_default_indicator_outputs(spark):
    catalogue = [
        Entry(
            "bollinger",
            ["close_price"],
            {"middle": "middle", "percent_b": "b"},
            {"window": 3},
        ),
        Entry(
            "eom",
            ["high_price", "low_price", "volume"],
            {"smoothed": "ease"},
            {"window": 3},
        ),
    ]
    result = values(enrich(frame(spark, make_rising_bars(4)), catalogue, strict=True))
    assert result["middle"] == [None, None, 102, 103]
    assert result["b"][-1] == approx(0.5 + 1 / (4 * math.sqrt(2 / 3)))
    assert result["ease"] == approx([None, None, None, 400_000])
