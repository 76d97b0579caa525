"""Schemas and reader for the market data tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PRICES = "open_price double, high_price double, low_price double, close_price double"

# IDs increase in delivery order, so the latest version of a record has the highest ID.
BAR_SCHEMA = (
    f"bar_id long, ticker string, trading_date timestamp_ntz, {_PRICES}, volume long, "
    "exchange_code string, remark string"
)
TRADE_SCHEMA = (
    "trade_id long, ticker string, traded_at timestamp_ntz, price double, quantity long"
)

SCHEMAS = {
    "price_bars": BAR_SCHEMA,
    "bar_updates": BAR_SCHEMA,
    "index_bars": f"bar_id long, trading_date timestamp_ntz, {_PRICES}, volume double",
    "fund_prices": "bar_id long, ticker string, trading_date date, close_price decimal(14, 4)",
    "contract_bars": (
        f"bar_id long, contract_id long, ticker string, trading_date date, {_PRICES}, volume long, "
        "settlement struct<price: double, basis: string>, flags array<string>, feed_checksum long"
    ),
    "trade_ticks": TRADE_SCHEMA,
    "listings": (
        "listing_id long, ticker string, issuer_name string, sector string, peer_group_id long"
    ),
    "stock_splits": "split_id long, ticker string, ex_date date, ratio double",
    "indicator_specs": "spec_id long, output_name string, kind string, window_rows int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the market data tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
