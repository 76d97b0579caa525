"""Streaming bar and VWAP aggregations that handle late-arriving and duplicate trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlewick.frames import run_concurrently
from candlewick.operators.bars import filter_invalid_rows, filter_valid_rows
from candlewick.operators.resample import (
    BAR_METRICS,
    combine_bars,
    trade_checks,
    trades_to_bars,
)
from candlewick.operators.versions import deduplicate_new_rows
from candlewick.sinks.batches import BatchLog
from candlewick.sinks.partitioned import PartitionedTable
from candlewick.streaming.job import StreamJob


class TradeWindows(StreamJob):
    """Maintains one bar per ticker and time window in a table partitioned by hour.

    Each micro-batch is deduplicated, aggregated into partial bars and merged with the existing
    bars. Every bar records the last batch ID applied to it, so replaying a batch is idempotent.
    ``buckets`` splits each hour by ticker so that a late trade rewrites only its own bucket;
    size it to give roughly one file of data per bucket per hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: str, slide: str, buckets: int
    ):
        super().__init__(spark, folder)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")
        self._length, self._slide = length, slide
        self._trades = BatchLog(spark, f"{folder}/trades")
        self._bars = PartitionedTable.hourly(spark, f"{folder}/bars", buckets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_trades = deduplicate_new_rows(
            filter_valid_rows(batch_df, trade_checks()),
            self._trades.before(batch_id),
            "trade_id",
        )
        trades, _ = run_concurrently(
            self.spark,
            lambda: self._trades.write(new_trades, batch_id),
            lambda: self.quarantine.write(
                filter_invalid_rows(batch_df, trade_checks()), batch_id
            ),
        )
        partial_bars = trades_to_bars(trades, self._length, self._slide)
        partial_bars = partial_bars.withColumn("last_batch", lit(batch_id).cast("long"))
        if not self._bars.exists():
            self._bars.replace(partial_bars)
            return
        existing_bars = self._bars.read_beside(partial_bars)
        applied_bars = existing_bars.where(col("last_batch") == batch_id)
        pending_bars = partial_bars.join(
            applied_bars, ["ticker", "trading_date"], "left_anti"
        )
        last_batch = F.max("last_batch").alias("last_batch")
        self._bars.replace_periods(
            combine_bars(existing_bars.unionByName(pending_bars), last_batch)
        )


class BarsFromTrades(TradeWindows):
    """Builds bars in the enrichment job's input schema. A late trade updates its window's bar."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str = "1 minute",
        buckets: int = 1,
    ):
        super().__init__(spark, folder, interval, interval, buckets)

    def result(self) -> DataFrame:
        return self._bars.read().select("ticker", "trading_date", *BAR_METRICS)


class SlidingVwap(TradeWindows):
    """Computes the volume-weighted average price over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "20 minutes",
        slide: str = "5 minutes",
        buckets: int = 1,
    ):
        super().__init__(spark, folder, length, slide, buckets)

    def result(self) -> DataFrame:
        return self._bars.read().select(
            "ticker",
            col("trading_date").alias("window_start"),
            (col("turnover") / col("volume")).alias("vwap"),
            "volume",
            "trade_count",
        )
