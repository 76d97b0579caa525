"""Scratch output locations for the built-in queries, under the cluster's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs.enrichment import EnrichmentJob
from candlewick.scratch import new_folder
from candlewick.settings import Settings
from candlewick.sinks.folder import FolderDatabase
from candlewick.sinks.partitioned import PartitionedTable

# With two years of history, this gives about four million bars per (month, bucket) partition.
BARS_PER_BUCKET = 100_000_000
MIN_BUCKETS = 2


def new_database(spark: SparkSession) -> FolderDatabase:
    """Create an empty database."""
    return FolderDatabase(spark, new_folder(spark, "database"))


def new_monthly_table(bars: DataFrame) -> PartitionedTable:
    """Return an unwritten table partitioned by month, with a bucket count sized for ``bars``."""
    spark = bars.sparkSession
    num_buckets = max(bars.count() // BARS_PER_BUCKET, MIN_BUCKETS)
    return PartitionedTable.monthly(spark, new_folder(spark, "table"), num_buckets)


def new_job(spark: SparkSession, folder: str) -> EnrichmentJob:
    """Create an enrichment job for the datasets in ``folder``, with an empty target database."""
    return EnrichmentJob(
        spark, Settings(database=new_folder(spark, "database"), local_root=folder)
    )


def new_model_path(spark: SparkSession) -> str:
    """Return a unique path for saving a model."""
    return f"{new_folder(spark, 'model')}/model.json"
