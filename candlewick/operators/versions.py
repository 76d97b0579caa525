"""Deduplicate versioned and redelivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from candlewick.functions.names import quote_columns


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as determined by ``order``.

    The aggregation combines rows before the shuffle, so heavily duplicated keys add no extra cost.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    latest_record = max_by(
        struct(*quote_columns(value_cols)), struct(*quote_columns(order))
    )
    latest_df = frame.groupBy(*quote_columns(keys)).agg(latest_record.alias("_newest"))
    return latest_df.select(*quote_columns(keys), "_newest.*").select(
        *quote_columns(frame.columns)
    )


def deduplicate_new_rows(
    batch_df: DataFrame, existing_df: DataFrame | None, id_column: str
) -> DataFrame:
    """Deduplicate an incoming batch and drop rows whose ID is already in ``existing_df``.

    Rows with the same ID are assumed to be exact duplicates. IDs mostly increase over time, so
    filtering on the batch's minimum ID lets the scan skip nearly all of ``existing_df``.
    """
    if existing_df is None:
        return batch_df.distinct()
    min_id = batch_df.agg(F.min(id_column)).first()[0]
    recent_ids = existing_df.select(id_column).where(col(id_column) >= min_id)
    return batch_df.distinct().join(recent_ids, id_column, "left_anti")
