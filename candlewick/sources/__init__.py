"""Data sources for bars: Parquet files, named datasets and the market data tables."""
