"""Assign documents to shards by best-fit-decreasing bin packing, without splitting a group.

Spark computes a histogram of group sizes, and the packing is planned from that histogram alone:
``n`` bytes in total give fewer than ``sqrt(2 * n)`` distinct sizes. Spark then numbers the groups
of each size and uses that number to look up each group's shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    floor,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)

from candlewick.frames import create_report_frame
from candlewick.functions.names import column, quote_column
from candlewick.llm.batches import utf8_bytes
from candlewick.llm.bin_packing import (
    BinAssignment,
    best_fit_decreasing,
    pack_into_bins,
)
from candlewick.llm.offsets import with_offsets
from candlewick.operators.lookup import join_lookup
from candlewick.scratch import stage

_CELL_ROWS = 50_000
_MIN_CELLS = 256
# Range join bucket width: a group is compared only with assignments overlapping its number's bucket.
_STRETCH = 1024


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: str | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Assign each group of documents to a single shard.

    Pass either a shard ``capacity`` in bytes, to get few shards, or a maximum number of ``shards``,
    to get nearly equal sizes. Rows are grouped by the ``group`` column, which defaults to the text
    column; null is treated as empty. A group larger than the capacity gets its own shard.

    Returns one row per input row, including null and duplicate ids: ``doc_id``, ``size`` (UTF-8
    bytes of the full text, plus 1 for a separator), ``text_crc32``, ``shard`` and ``slot`` (the
    row's zero-based position in the shard). Hashes break ties between groups and determine slot
    order, regardless of partitioning. Other columns are ignored. Empty input gives an empty result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("Give either a capacity or a number of shards, of at least 1")
    doc_sizes = docs.select(
        column(doc_id).alias("doc_id"),
        (length(utf8_bytes(text)).cast("long") + 1).alias("size"),
        crc32(utf8_bytes(text)).alias("text_crc32"),
        unhex(sha2(utf8_bytes(group or text), 256)).alias("group"),
    )
    doc_sizes = stage(doc_sizes, "sizes")
    group_sizes = stage(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("bytes")), "groups"
    )
    size_counts = group_sizes.groupBy("bytes").count().toArrow()
    histogram = list(
        zip(size_counts["bytes"].to_pylist(), size_counts["count"].to_pylist())
    )
    assignments = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else pack_into_bins(histogram, shards)
    )

    assigned = join_lookup(
        doc_sizes, _map_groups_to_shards(group_sizes, assignments), ["group"], "inner"
    ).drop("group")
    identity_columns = ["doc_id", "text_crc32", "size"]
    return with_offsets(
        assigned,
        "slot",
        ["shard"],
        identity_columns,
        lit(1),
        _get_cell_count(doc_sizes.count()),
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, doc_id: str = "doc_id"
) -> None:
    """Write documents to a new directory, partitioned by their shard from ``assign_shards``.

    Reading a shard's files in name order gives its rows in ``slot`` order. Ids must be unique.
    """
    if not assignments.groupBy("doc_id").count().where("count > 1").isEmpty():
        raise ValueError(
            "Rows that share an id cannot be told apart; give each its own"
        )
    rows = docs.drop("shard", "slot").alias("rows")
    join_condition = col(f"rows.{quote_column(doc_id)}").eqNullSafe(
        col("places.doc_id")
    )
    assigned = rows.join(assignments.alias("places"), join_condition).select(
        "rows.*", "shard", "slot"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _get_cell_count(rows: int) -> int:
    return max(rows // _CELL_ROWS, _MIN_CELLS)


def _map_groups_to_shards(
    group_sizes: DataFrame, assignments: list[BinAssignment]
) -> DataFrame:
    def get_range_bucket(number: Column) -> Column:
        return floor(number / _STRETCH)

    cell_count = _get_cell_count(
        max((assignment.end for assignment in assignments), default=0)
    )
    numbered = with_offsets(
        group_sizes, "number", ["bytes"], ["group"], lit(1), cell_count
    )
    plan = create_report_frame(
        group_sizes.sparkSession,
        assignments,
        "bytes long, first long, end long, shard int",
    )
    first, last = col("first"), col("end") - 1
    plan = plan.withColumn(
        "stretch", explode(sequence(get_range_bucket(first), get_range_bucket(last)))
    )
    numbered = numbered.withColumn("stretch", get_range_bucket(col("number")))
    joined = numbered.join(plan, ["bytes", "stretch"])
    return joined.where(col("number").between(first, last)).select("group", "shard")
