"""Bar *patterns*: feature vectors of six scale-invariant indicators, each clipped to [-1, 1]."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col

from candlewick.functions.numbers import clip
from candlewick.indicators.enrich import add_indicators
from candlewick.operators.bars import (
    BAR_IDENTITY,
    select_core_columns,
    per_clean_series,
)
from candlewick.operators.neighbours import nearest_neighbours
from candlewick.operators.steps import Layer, Rolling, Shift
from candlewick.operators.versions import latest
from candlewick.operators.whole_series import Series
from candlewick.scratch import stage

FEATURES = ("rsi", "stochk", "roc", "cmf", "bbw", "atr")

_INDICATORS = ("rsi_14d", "stochk_14d", "roc_12d", "cmf_20d", "bbw_20d", "atr_14d")


def bar_patterns(bars: DataFrame) -> DataFrame:
    """Return the clean bars with all six features, staged because models read them many times."""
    return _build_patterns(bars, {}, [])


def build_labelled_patterns(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """Return patterns with labels from the next ``horizon`` clean bars, null if fewer follow.

    ``went_up`` is 1 if the last of them closed higher, ``actual_range`` is their mean range as a
    percentage of the close, and ``known_at`` is the date on which both became known.
    """
    close = col("close_price")
    bar_range = 100 * (col("high_price") - col("low_price")) / close
    lookahead = {
        "_later_close": Shift(close, -horizon),
        "known_at": Shift("trading_date", -horizon),
        "actual_range": Rolling(avg, bar_range, horizon, back=-horizon),
    }
    went_up = (col("_later_close") > close).cast("int").alias("went_up")
    return _build_patterns(bars, lookahead, [went_up, "actual_range", "known_at"])


def find_similar_setups(patterns: DataFrame, count: int = 10) -> DataFrame:
    """Find the nearest neighbours of each ticker's latest pattern in other tickers' history."""
    points = patterns.select(
        col("bar_id").alias("id"),
        col("ticker").alias("owner"),
        array(*FEATURES).alias("point"),
        "trading_date",
    )
    queries = latest(points, ["owner"], ["trading_date"])
    matches = nearest_neighbours(
        queries.drop("trading_date"), points.drop("trading_date"), count
    )
    return matches.select(
        col("owner").alias("ticker"),
        "place",
        col("id").alias("probe_bar_id"),
        col("match_id").alias("match_bar_id"),
        col("match_owner").alias("match_ticker"),
        "distance",
    )


def _build_patterns(
    bars: DataFrame, lookahead: Layer, labels: list[Column | str]
) -> DataFrame:
    rsi, stochastic, roc, cmf, width, atr = map(col, _INDICATORS)
    scaled = (
        rsi / 100,
        stochastic / 100,
        roc / 100,
        cmf,
        width / 100,
        atr / col("close_price"),
    )
    features = [
        clip(value, -1.0, 1.0).alias(name) for name, value in zip(FEATURES, scaled)
    ]

    def compute_features(series: Series) -> DataFrame:
        enriched = add_indicators(series.add(lookahead), *_INDICATORS).frame
        return enriched.dropna(subset=_INDICATORS).select(
            *BAR_IDENTITY, *features, *labels
        )

    return stage(
        per_clean_series(select_core_columns(bars), compute_features), "patterns"
    )
