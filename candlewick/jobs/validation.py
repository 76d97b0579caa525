"""Split raw bars into accepted and quarantined rows, and build the clean feature table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from candlewick.analysis.features import build_clean_features
from candlewick.operators.bars import (
    BAR_VALUES,
    bar_checks,
    clean_bars,
    first_failed_check,
)
from candlewick.sinks.database import Database

log = logging.getLogger(__name__)

REQUIRED_TYPES = {
    "bar_id": NumericType,
    "ticker": StringType,
    "trading_date": (DateType, TimestampType, TimestampNTZType),
    **dict.fromkeys(BAR_VALUES, NumericType),
}


@dataclass(frozen=True)
class ValidationResult:
    """Accepted bars, quarantined bars with their ``verdict``, and row counts per verdict."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def check_columns(bars: DataFrame) -> None:
    """Raise ``ValueError`` if a required column is missing or has an unsupported type."""
    types = {field.name: field.dataType for field in bars.schema}
    invalid_columns = [
        name
        for name, allowed in REQUIRED_TYPES.items()
        if not isinstance(types.get(name), allowed)
    ]
    if invalid_columns:
        raise ValueError(
            f"Columns absent or of an unusable type: {', '.join(invalid_columns)}"
        )


def validate(
    bars: DataFrame,
    database: Database,
    accepted_table: str = "accepted_bars",
    quarantine_table: str = "quarantined_bars",
) -> ValidationResult:
    """Save the clean bars, and quarantine the rejected rows with all their columns.

    A rejected row's verdict is its first failed check, or ``'superseded'`` if it is valid but not
    the latest valid version of its bar. The anti join uses ``bar_id``, a key without skew.
    """
    check_columns(bars)
    accepted_df = database.save(clean_bars(bars), accepted_table, keep_nan=True)
    verdict = coalesce(first_failed_check(bar_checks()), lit("superseded"))
    rejected_df = bars.join(accepted_df, "bar_id", "left_anti").withColumn(
        "verdict", verdict
    )
    quarantined_df = database.save(rejected_df, quarantine_table, keep_nan=True)
    counts = {
        "ok": accepted_df.count(),
        **dict(quarantined_df.groupBy("verdict").count().collect()),
    }
    log.info("Validated bars: %s", counts)
    return ValidationResult(accepted_df, quarantined_df, counts)


def build_feature_table(
    bars: DataFrame, database: Database, table: str = "features"
) -> DataFrame:
    """Save and return the clean bars with all indicators, and log the rejected row count."""
    check_columns(bars)
    features_df = database.save(build_clean_features(bars), table, keep_nan=True)
    rows_read = bars.count()
    rows_written = features_df.count()
    log.info(
        "%s: %d rows read, %d rejected, %d written",
        table,
        rows_read,
        rows_read - rows_written,
        rows_written,
    )
    return features_df
