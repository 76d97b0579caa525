"""Cross-sectional queries that compare tickers with the market, their sector and their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.analysis import cross_section, peers
from candlewick.analysis.features import build_split_adjusted_features
from candlewick.analysis.portfolios import build_monthly_portfolios
from candlewick.sources.tables import read_table


def momentum_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten tickers per day by 12-day rate of change."""
    return cross_section.get_top_movers(read_table(spark, folder, "price_bars"))


def momentum_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest quintile portfolios formed monthly on the split-adjusted rate of change."""
    bars, splits = (
        read_table(spark, folder, name) for name in ("price_bars", "stock_splits")
    )
    portfolios = build_monthly_portfolios(
        build_split_adjusted_features(bars, splits), "roc_12d", "adj_close"
    )
    return portfolios.withColumnRenamed("portfolio", "quintile")


def cross_section_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cross-sectional RSI percentiles and rate-of-change z-scores."""
    return cross_section.compute_daily_scores(read_table(spark, folder, "price_bars"))


def sector_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many tickers are overbought, oversold or rising, per sector and day."""
    bars, listings = (
        read_table(spark, folder, name) for name in ("price_bars", "listings")
    )
    return cross_section.compute_sector_breadth(bars, listings)


def indicator_rank_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-sectional rank IC of three indicators against five-day forward returns."""
    return cross_section.compute_rank_ic(read_table(spark, folder, "price_bars"))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker pairs within a peer group whose rate-of-change correlation is at least 0.6."""
    bars, listings = (
        read_table(spark, folder, name) for name in ("price_bars", "listings")
    )
    return peers.find_correlated_pairs(bars, listings)


def peer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into the connected components of the correlated-pairs graph."""
    return peers.find_ticker_clusters(correlated_peers(spark, folder))
