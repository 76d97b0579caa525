"""Test data builders for small series with known indicator values."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlewick.frames import create_report_frame

BAR_SCHEMA = (
    "bar_id long, ticker string, trading_date timestamp_ntz, high_price double, low_price double, "
    "close_price double, volume long"
)


def make_bar(i: int, ticker: str | None, high, low, close, volume) -> dict:
    """Build a bar for the ``i``-th day of 2024."""
    return {
        "bar_id": i,
        "ticker": ticker,
        "trading_date": datetime(2024, 1, 1) + timedelta(days=i - 1),
        "high_price": high,
        "low_price": low,
        "close_price": close,
        "volume": volume,
    }


def make_rising_bars(num_rows: int = 40) -> list[dict]:
    """Build a series whose close rises by 1 on every bar."""
    return [
        make_bar(i, "ramp", 101 + i, 97 + i, 100 + i, 1000)
        for i in range(1, num_rows + 1)
    ]


def make_flat_bars(num_rows: int = 40) -> list[dict]:
    """Build a series with a constant price."""
    return [make_bar(i, "flat", 50, 50, 50, 100) for i in range(1, num_rows + 1)]


def make_zigzag_bars(num_rows: int = 40, ticker: str | None = "zigzag") -> list[dict]:
    """Build a series with rises, falls, price gaps and unchanged closes."""
    closes = {i: 100 + i * i % 11 for i in range(1, num_rows + 1)}
    return [
        make_bar(
            i, ticker, close + 1 + i % 3, close - 1 - i % 4, close, 1000 + 100 * (i % 7)
        )
        for i, close in closes.items()
    ]


def override_rows(bars: list[dict], row_numbers, **overrides) -> list[dict]:
    """Return the bars with ``overrides`` applied at the given 1-based row numbers."""
    return [
        bar | overrides if row_number in row_numbers else bar
        for row_number, bar in enumerate(bars, start=1)
    ]


def frame(spark: SparkSession, bars: list[dict]) -> DataFrame:
    """Create a DataFrame from the bars, reversed so that code cannot rely on input row order."""
    return create_report_frame(
        spark, [list(bar.values()) for bar in reversed(bars)], BAR_SCHEMA
    )


def values(df: DataFrame, order: str = "bar_id") -> dict[str, list]:
    """Collect each column into a list, with rows sorted by the ``order`` column."""
    return df.toArrow().sort_by(order).to_pydict()


def null_rows(column: list) -> list[int]:
    """Return the 1-based row numbers of null values."""
    return [
        row_number for row_number, value in enumerate(column, start=1) if value is None
    ]
