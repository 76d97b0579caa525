"""As-of join at daily granularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, last, lit, struct


def join_as_of_day(
    days: DataFrame,
    facts: DataFrame,
    keys: Sequence[str] = (),
    *,
    same_day: bool = True,
) -> DataFrame:
    """Join each distinct key and ``trade_day`` in ``days`` to the latest fact as of that day.

    ``facts`` must have one row per key and ``trade_day``. Both sides are unioned and forward-filled
    with unbounded lookback, which avoids a range join and leaves at most two rows per key and
    calendar day. Fact columns are null until the first fact for a key. If ``same_day`` is False,
    only facts from earlier days match.
    """
    join_keys = [*keys, "trade_day"]
    value_cols = [name for name in facts.columns if name not in join_keys]
    left = days.select(*join_keys).distinct().withColumn("_asked", lit(True))
    right = facts.select(
        *join_keys, lit(False).alias("_asked"), struct(*value_cols).alias("_fact")
    )
    tiebreaker = asc("_asked") if same_day else desc("_asked")
    window = Window.partitionBy(*keys).orderBy("trade_day", tiebreaker)
    fill_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_fact", last("_fact", ignorenulls=True).over(fill_window))
        .where("_asked")
        .select(*join_keys, "_fact.*")
    )
