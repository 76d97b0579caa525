"""Find tickers with correlated momentum within a peer group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from candlewick.functions.numbers import varies
from candlewick.indicators.enrich import add_indicators
from candlewick.operators.bars import to_daily_series, current_listings, daily_closes
from candlewick.operators.components import connected_components
from candlewick.operators.lookup import join_lookup
from candlewick.scratch import checkpoint

PAIR_SCHEMA = "ticker_a string, ticker_b string, peer_group_id long, common_days long, correlation double"

# A variance below this fraction of the sum of squares is unreliable (catastrophic cancellation).
CANCELLATION_TOLERANCE = 1e-5


def find_correlated_pairs(
    bars: DataFrame,
    listings: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.6,
    tile_tickers: int = 500,
) -> DataFrame:
    """Find pairs within a peer group whose daily rates of change correlate over their common days.

    Candidate pairs are never materialised as rows. Each ticker is shuffled as one vector, bounded
    by the number of days. Groups are split into tiles of about ``tile_tickers`` tickers, and each
    task correlates two tiles by matrix multiplication, emitting only the qualifying pairs. Every
    pair is evaluated, regardless of group size.
    """
    roc_df = add_indicators(
        to_daily_series(daily_closes(bars)), "roc_12d"
    ).frame.dropna(subset=["roc_12d"])
    observation = struct(
        unix_date("trade_day").alias("day"), col("roc_12d").alias("value")
    )
    vectors = (
        roc_df.groupBy("ticker")
        .agg(
            collect_list(observation).alias("readings"),
            varies("roc_12d").alias("varies"),
        )
        .where(col("varies") & (size("readings") >= min_days))
    )
    members = current_listings(
        listings.select("listing_id", "ticker", "peer_group_id")
    ).dropna()
    tile_counts = members.groupBy("peer_group_id").agg(
        ceil(count("*") / tile_tickers).alias("tiles")
    )
    with_tile_counts = join_lookup(members, tile_counts, ["peer_group_id"])
    replicated = vectors.join(with_tile_counts, "ticker").select(
        "ticker",
        "readings",
        "peer_group_id",
        pmod(xxhash64("ticker"), "tiles").alias("tile"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("other"),
    )
    return (
        replicated.withColumns(
            {"low": least("tile", "other"), "high": greatest("tile", "other")}
        )
        .groupBy("peer_group_id", "low", "high")
        .applyInArrow(
            lambda table: _correlate_tiles(table, min_days, min_correlation),
            PAIR_SCHEMA,
        )
    )


def find_ticker_clusters(pairs: DataFrame) -> DataFrame:
    """Cluster tickers into the connected components of ``pairs``, labelled by smallest ticker."""
    edges = checkpoint(pairs.select("ticker_a", "ticker_b"))
    endpoints = edges.select(explode(array("ticker_a", "ticker_b")).alias("ticker"))
    degrees = endpoints.groupBy("ticker").agg(count("*").alias("link_count"))
    components = connected_components(edges).toDF("ticker", "cluster_ticker")
    cluster_sizes = components.groupBy("cluster_ticker").agg(
        count("*").alias("cluster_size")
    )
    return (
        join_lookup(components, cluster_sizes, ["cluster_ticker"])
        .join(degrees, "ticker")
        .select("ticker", "cluster_ticker", "cluster_size", "link_count")
    )


def _correlate_tiles(
    table: pa.Table, min_days: int, min_correlation: float
) -> pa.Table:
    table = table.sort_by("ticker")
    matrix = _build_ticker_day_matrix(table["readings"])
    tile_ids = table["tile"].to_numpy()
    low_tile = table["low"][0].as_py()
    high_tile = table["high"][0].as_py()
    left = np.flatnonzero(tile_ids == low_tile)
    right = np.flatnonzero(tile_ids == high_tile)
    common_days, correlation = _pairwise_correlation(
        matrix[left], matrix[right], min_days
    )
    qualifies = (common_days >= min_days) & (correlation >= min_correlation)
    i, j = np.nonzero(np.triu(qualifies, 1) if low_tile == high_tile else qualifies)
    return pa.table(
        {
            "ticker_a": table["ticker"].take(np.minimum(left[i], right[j])),
            "ticker_b": table["ticker"].take(np.maximum(left[i], right[j])),
            "peer_group_id": table["peer_group_id"].take(left[i]),
            "common_days": common_days[i, j].astype(np.int64),
            "correlation": np.minimum(correlation[i, j], 1.0),
        }
    )


def _build_ticker_day_matrix(observations: pa.ChunkedArray) -> np.ndarray:
    """Pivot to one row per ticker and one column per observed day, with NaN for missing values."""
    flattened = pc.list_flatten(observations)
    days, day_index = np.unique(
        pc.struct_field(flattened, "day").to_numpy(), return_inverse=True
    )
    ticker_index = np.repeat(
        np.arange(len(observations)), pc.list_value_length(observations).to_numpy()
    )
    matrix = np.full((len(observations), len(days)), np.nan)
    matrix[ticker_index, day_index] = pc.struct_field(flattened, "value").to_numpy()
    return matrix


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation for every pair of left and right rows.

    The correlation is NaN if either row is constant over their common days.
    """
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x, y = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    common_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_unstable = (sq_dev_x <= CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y <= CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in np.argwhere(is_unstable & (common_days >= min_days)):
        overlap = np.stack([left[i], right[j]])[:, mask_x[i] * mask_y[j] > 0]
        correlation[i, j] = (
            np.corrcoef(overlap)[0, 1] if np.ptp(overlap, 1).all() else np.nan
        )
    return common_days, correlation
