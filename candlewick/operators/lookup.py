"""Skew-aware joins to a lookup table with one row per key, spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlewick.functions.names import quote_columns
from candlewick.operators.skew import measure_skew
from candlewick.scratch import checkpoint, checkpoint_bytes

BROADCAST_BYTES = 16 * 1024 * 1024


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Eagerly materialize ``lookup`` and join it to ``rows``, broadcasting it if it is small.

    A larger lookup uses a shuffle join, except for skewed keys. There are few enough of those that
    their lookup rows can always be broadcast, which avoids shuffling the skewed rows.
    """
    keys, lookup = list(keys), checkpoint(lookup)
    if checkpoint_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys, how)
    skew = measure_skew(rows.select(*quote_columns(keys)))
    (regular_rows, skewed_rows), (regular_lookup, skewed_lookup) = skew.split(
        rows
    ), skew.split(lookup)
    joined = regular_rows.join(regular_lookup, keys, how)
    if skewed_rows is None:
        return joined
    return joined.unionByName(skewed_rows.join(broadcast(skewed_lookup), keys, how))


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``wanted``."""
    matched = join_lookup(
        rows, wanted.select(*quote_columns(keys)).distinct(), keys, "left_semi"
    )
    return matched.select(*quote_columns(rows.columns))
