"""Point-in-time indicators as of each bar's arrival, for backtests without look-ahead bias.

Recomputing a series after every late or corrected bar would be quadratic. Instead, each delivery
merges a logarithmic number of summaries of the preceding segments, as of its arrival.

A skewed ticker is partitioned twice: into *blocks* by date and into *epochs* by arrival. The first
pass groups by block and summarizes the block after each of its deliveries. The second groups by
epoch and merges each delivery with the preceding blocks as of its arrival. To do so, an epoch also
receives each block's latest summary from earlier epochs. Block and epoch sizes are at least the
square root of the row count, so this overhead is also linear.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.indicators.catalogue import INDICATOR_COLUMNS
from candlewick.indicators.stretches import (
    BAR_DTYPE,
    SEGMENT_DTYPE,
    joined,
    compute_last_indicators,
    create_single_bar_segments,
)
from candlewick.operators.bars import bar_checks, select_core_columns, filter_valid_rows
from candlewick.operators.blocked_series import BLOCK, LAST_BLOCK, BlockedSeries
from candlewick.operators.skew import SkewProfile, measure_skew
from candlewick.operators.steps import POSITION
from candlewick.operators.versioned_fold import fold_versions

_RESULT_SCHEMA = pa.schema(
    {
        "bar_id": pa.int64(),
        "ticker": pa.string(),
        "trading_date": pa.timestamp("us"),
        "close_price": pa.float64(),
        "known_bars": pa.int64(),
        **{
            name: pa.int64() if name == "obv" else pa.float64()
            for name in INDICATOR_COLUMNS
        },
    }
)
# One row per block and epoch: the block's serialized changes and the bars they reference.
_CELL_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "epoch": pa.int64(),
        "changes": pa.binary(),
        "bars": pa.binary(),
    }
)
# "stretches" holds two segments: the full block after a delivery, and its prefix up to that bar.
_CHANGE_DTYPE = np.dtype(
    [
        ("bar_id", "i8"),
        ("block", "i8"),
        ("epoch", "i8"),
        ("stretches", SEGMENT_DTYPE, 2),
    ]
)
_READ_ROWS = 4096
# Non-skewed tickers are replayed together, in groups of roughly this many deliveries.
_GROUP_ROWS = 4096


def build_point_in_time_features(
    deliveries: DataFrame, max_task_rows: int = 50_000
) -> DataFrame:
    """Return each valid delivery with the default indicators as of its arrival.

    The values match what ``build_clean_features`` computes for the bar using only the deliveries up
    to and including it, ordered by ``bar_id``, which must be unique. ``known_bars`` is the bar's
    position in that series. Superseded versions keep their rows, and later deliveries never change
    an existing row.

    A ticker with more than ``max_task_rows`` deliveries is split across tasks, which does not
    affect the results.
    """
    valid_df = select_core_columns(filter_valid_rows(deliveries, bar_checks()))
    valid_df = valid_df.withColumn(
        "trading_date", col("trading_date").cast("timestamp_ntz")
    )
    schema = from_arrow_schema(_RESULT_SCHEMA, prefer_timestamp_ntz=True)
    skew = measure_skew(valid_df.select("ticker"), max_task_rows)
    non_skewed_df, skewed_df = skew.split(valid_df)
    bucket = pmod(xxhash64("ticker"), lit(deliveries.count() // _GROUP_ROWS + 1))
    by_bucket = non_skewed_df.withColumn("group", bucket).groupBy("group")
    features_df = by_bucket.applyInArrow(_compute_ticker_features, schema)
    if skewed_df is None:
        return features_df
    by_block = _assign_epochs_and_blocks(skewed_df, skew).groupBy("ticker", BLOCK)
    by_epoch = by_block.applyInArrow(
        _build_block_cells, from_arrow_schema(_CELL_SCHEMA)
    ).groupBy("ticker", "epoch")
    return features_df.unionByName(
        by_epoch.applyInArrow(_compute_epoch_features, schema)
    )


def _assign_epochs_and_blocks(rows: DataFrame, skew: SkewProfile) -> DataFrame:
    by_arrival_df = BlockedSeries.cut(rows, ["ticker"], ["bar_id"], skew).frame.drop(
        POSITION
    )
    epochs_df = by_arrival_df.withColumnsRenamed(
        {BLOCK: "epoch", LAST_BLOCK: "last_epoch"}
    )
    return BlockedSeries.cut(
        epochs_df, ["ticker"], ["trading_date", "bar_id"], skew
    ).frame


def _compute_ticker_features(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("ticker", "ascending"), ("bar_id", "ascending")])
    tickers = rows["ticker"].combine_chunks()
    bars, _, prefixes = _replay_deliveries(
        rows, tickers.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    return _build_result_table(tickers, bars, prefixes)


def _build_block_cells(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("bar_id")
    bars, totals, prefixes = _replay_deliveries(rows, np.zeros(len(rows), np.int64))
    epochs = rows["epoch"].to_numpy()
    changes = np.empty(len(bars), _CHANGE_DTYPE)
    changes["bar_id"], changes["block"], changes["epoch"] = (
        bars["bar_id"],
        rows[BLOCK],
        epochs,
    )
    changes["stretches"] = np.column_stack([totals, prefixes])

    cells, ticker = [], rows["ticker"][0].as_py()
    for epoch in range(epochs[0], rows["last_epoch"][0].as_py() + 1):
        start, stop = np.searchsorted(epochs, [epoch, epoch + 1])
        cell_changes = changes[max(start - 1, 0) : stop].copy()
        referenced_indexes = np.union1d(*_get_bar_indexes(cell_changes))
        for indexes in _get_bar_indexes(cell_changes):
            indexes[:] = np.searchsorted(referenced_indexes, indexes)
        cells.append(
            (ticker, epoch, cell_changes.tobytes(), bars[referenced_indexes].tobytes())
        )
    return pa.Table.from_struct_array(pa.array(cells, pa.struct(_CELL_SCHEMA)))


def _compute_epoch_features(cells: pa.Table) -> pa.Table:
    cell_changes = [
        np.frombuffer(data, _CHANGE_DTYPE) for data in cells["changes"].to_pylist()
    ]
    cell_bars = [np.frombuffer(data, BAR_DTYPE) for data in cells["bars"].to_pylist()]
    changes = np.concatenate(cell_changes)
    bars = np.concatenate(cell_bars)
    offsets = np.repeat(
        np.cumsum([0, *map(len, cell_bars[:-1])]), list(map(len, cell_changes))
    )
    for indexes in _get_bar_indexes(changes):
        indexes += offsets[:, None, None]

    changes = changes[np.argsort(changes["bar_id"])]
    merge = partial(joined, bars)
    totals, prefixes = changes["stretches"].T
    preceding, _ = fold_versions(changes["block"], totals, merge)
    in_epoch = changes["epoch"] == cells["epoch"][0].as_py()
    tickers = pa.repeat(cells["ticker"][0], int(in_epoch.sum()))
    return _build_result_table(
        tickers, bars, merge(preceding[in_epoch], prefixes[in_epoch])
    )


def _replay_deliveries(
    rows: pa.Table, ticker_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bars in arrival order, with the total and prefix segments after each delivery.

    The total covers all of the ticker's bars received so far; the prefix ends at the delivered bar.
    Each ticker's rows must be contiguous, and ``ticker_ids`` gives the ticker index of each row.
    """
    bars = np.empty(len(rows), BAR_DTYPE)
    for name in BAR_DTYPE.names:
        bars[name] = rows[name].to_numpy()
    bar_segments = create_single_bar_segments(len(bars))
    merge = partial(joined, bars)
    positions = np.argsort(
        np.lexsort((bars["trading_date"], ticker_ids))
    ) - ticker_ids.searchsorted(ticker_ids)
    preceding, totals = fold_versions(positions, bar_segments, merge, ticker_ids)
    return bars, totals, merge(preceding, bar_segments)


def _get_bar_indexes(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return changes["stretches"]["head"], changes["stretches"]["tail"]


def _build_result_table(
    tickers: pa.Array, bars: np.ndarray, prefixes: np.ndarray
) -> pa.Table:
    tables = []
    for start in range(0, len(prefixes), _READ_ROWS):
        batch = prefixes[start : start + _READ_ROWS]
        last_bars = bars[batch["tail"][:, 0]]
        columns = {
            name: last_bars[name] for name in BAR_DTYPE.names
        } | compute_last_indicators(bars, batch)
        columns |= {
            "ticker": tickers.slice(start, len(batch)),
            "known_bars": batch["count"],
        }
        tables.append(pa.table(columns, _RESULT_SCHEMA))
    return pa.concat_tables(tables)
