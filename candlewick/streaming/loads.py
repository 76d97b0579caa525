"""Streaming jobs that ingest datasets from a landing directory and summarize a bar feed."""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    substr,
    substring_index,
    when,
)

from candlewick.files import glob_paths, qualify_path
from candlewick.frames import run_concurrently, union_all
from candlewick.indicators.catalogue import INDICATOR_COLUMNS
from candlewick.indicators.enrich import enrich, resolve_series_keys
from candlewick.jobs.enrichment import read_in_delivery_order
from candlewick.jobs.summary import summarize
from candlewick.operators.versions import deduplicate_new_rows
from candlewick.sinks.batches import BatchLog, Snapshot
from candlewick.sinks.database import nan_as_null
from candlewick.sources.parquet import FILE_ORDER
from candlewick.streaming.job import StreamJob

log = logging.getLogger(__name__)


class LandingFolderLoader(StreamJob):
    """Enriches each dataset moved into a landing directory, independently and exactly once.

    A dataset is a Parquet file or directory with any schema that the enrichment job accepts.
    Datasets with the same schema are processed and stored together. The stream carries only file
    paths: the first file seen from a dataset triggers a read of all its files, so a series is never
    split across micro-batches. ``summaries`` has one row per completed dataset.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str):
        super().__init__(spark, folder)
        self.summaries = BatchLog(spark, f"{folder}/summaries")
        self._landing = qualify_path(spark, landing_dir)

    def arrivals(self, max_files: int = 100) -> DataFrame:
        """Return the job's input stream. ``max_files`` also limits the datasets per micro-batch."""
        reader = self.spark.readStream.format("binaryFile")
        reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader.options(recursiveFileLookup=True, maxFilesPerTrigger=max_files)
        return reader.option("maxFileAge", "36500d").load(self._landing).select("path")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        relative_path = substr("path", lit(len(self._landing) + 2))
        datasets = batch_df.select(
            substring_index(relative_path, "/", 1).alias("dataset_name")
        )
        new_datasets = _exclude_seen(
            datasets.distinct(), self.summaries.before(batch_id), "dataset_name"
        )
        names = sorted(name for (name,) in new_datasets.collect())
        if not names:
            return
        log.info("Enriching datasets %s", names)
        bars_by_schema = defaultdict(list)
        for bars in run_concurrently(
            self.spark, *(partial(self._read, name) for name in names)
        ):
            bars_by_schema[sha256(repr(bars.dtypes).encode()).hexdigest()[:16]].append(
                bars
            )
        enriched_dfs = [
            self._enrich(union_all(bars_by_schema[schema_hash]), schema_hash, batch_id)
            for schema_hash in bars_by_schema
        ]
        summaries = union_all(summarize(df, by=["dataset_name"]) for df in enriched_dfs)
        defaults = {"row_count": 0, "feature_count": len(INDICATOR_COLUMNS)}
        self.summaries.write(
            new_datasets.join(summaries, "dataset_name", "left").fillna(defaults),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Union all enriched datasets by column name, allowing missing columns and widening types."""
        enriched_dfs = self.by_layout()
        if not enriched_dfs:
            raise FileNotFoundError(f"No dataset has been enriched into {self.folder}")
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), enriched_dfs
        )

    def by_layout(self) -> list[DataFrame]:
        """Return the enriched datasets as stored, with one DataFrame per schema."""
        paths = glob_paths(self.spark, f"{self.folder}/enriched/*")
        batch_logs = (BatchLog(self.spark, path) for path in paths)
        return [
            batch_log.read()
            for batch_log in batch_logs
            if batch_log.last_batch() is not None
        ]

    def _enrich(self, bars: DataFrame, schema_hash: str, batch_id: int) -> DataFrame:
        enriched_df = enrich(
            bars, key=["dataset_name", *resolve_series_keys(bars)]
        ).drop(*FILE_ORDER)
        batch_log = BatchLog(self.spark, f"{self.folder}/enriched/{schema_hash}")
        return batch_log.write(nan_as_null(enriched_df), batch_id)

    def _read(self, name: str) -> DataFrame:
        bars = read_in_delivery_order(self.spark, f"{self._landing}/{name}")
        return bars.select(lit(name).alias("dataset_name"), "*")


class FeedSummary(StreamJob):
    """Maintains an exact load summary for a bar feed with at-least-once delivery.

    Bar IDs and tickers are persisted for deduplication, so each micro-batch adds only new ones to
    the previous summary.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._bars = BatchLog(spark, f"{folder}/bars")
        self._tickers = BatchLog(spark, f"{folder}/tickers")
        self._summary = Snapshot(spark, f"{folder}/summary")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_bars = batch_df.select("bar_id", "ticker", "trading_date")
        bars = deduplicate_new_rows(
            incoming_bars, self._bars.before(batch_id), "bar_id"
        )
        tickers = batch_df.select("ticker").dropna().distinct()
        tickers = _exclude_seen(tickers, self._tickers.before(batch_id), "ticker")
        received_count, new_bars, new_ticker_count = run_concurrently(
            self.spark,
            batch_df.count,
            lambda: self._bars.write(bars, batch_id),
            lambda: self._tickers.write(tickers, batch_id).count(),
        )

        valid_bar_date = when(col("ticker").isNotNull(), col("trading_date"))
        summary = new_bars.agg(
            lit(received_count).cast("long").alias("received_count"),
            count_if(isnull("ticker")).alias("dropped_count"),
            count("ticker").alias("row_count"),
            F.min(valid_bar_date).alias("first_date"),
            F.max(valid_bar_date).alias("last_date"),
            lit(new_ticker_count).cast("long").alias("ticker_count"),
        )
        prev_summary = self._summary.before(batch_id)
        if prev_summary is not None:
            agg_funcs = {"first_date": F.min, "last_date": F.max}
            agg_exprs = (
                agg_funcs.get(name, F.sum)(name).alias(name) for name in summary.columns
            )
            summary = summary.unionByName(prev_summary).agg(*agg_exprs)
        self._summary.write(summary, batch_id)

    def result(self) -> DataFrame:
        return self._summary.read()


def _exclude_seen(df: DataFrame, seen_df: DataFrame | None, join_key: str) -> DataFrame:
    return df if seen_df is None else df.join(seen_df, join_key, "left_anti")
