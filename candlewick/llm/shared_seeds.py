"""Find every short word n-gram that occurs in more than one document.

There is one n-gram per word, so they are packed into one array per hash bucket for the shuffle.
The buckets are shuffled in several passes to keep the shuffle files small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from candlewick.llm.batches import (
    to_binary_array,
    flatten_binary,
    expand_ranges,
    split_batches,
)
from candlewick.llm.seeds import hash_ngrams
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage

# ``level`` is floor(log2(document frequency)); ``seen`` is true if an earlier document has the seed.
SHARED_SEED_DTYPE = np.dtype([("seed", "<i8"), ("level", "i1"), ("seen", "?")])

_SEEDS_PER_BUCKET = 1_000_000
_PASSES = 3


def find_shared_seeds(texts: DataFrame, length: int) -> DataFrame:
    """Return each ``doc`` with its ``shared`` n-grams of ``length`` words, as binary arrays."""
    word_count = (texts.agg(F.sum(F.length("words"))).first()[0] or 0) // 4
    bucket_count = word_count // _SEEDS_PER_BUCKET + 1
    pass_count = min(_PASSES, bucket_count)
    results = []
    for pass_index in range(pass_count):
        pack = partial(
            _pack_seeds,
            length=length,
            wanted=range(pass_index, bucket_count, pass_count),
        )
        packed = texts.mapInArrow(pack, "bucket long, seeds binary, docs binary")
        grouped = packed.repartition(bucket_count, "bucket").groupBy("bucket")
        results.append(
            stage(grouped.applyInArrow(_shared, "doc long, shared binary"), "shared")
        )
    by_doc = reduce(DataFrame.unionByName, results).groupBy("doc")
    return by_doc.agg(collect_list("shared").alias("shared"))


def _pack_seeds(
    batches: Iterator[pa.RecordBatch], length: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "words"):
        data, text_offsets = flatten_binary(batch["words"])
        word_hashes = data.view("<u4")
        text_offsets = text_offsets // word_hashes.itemsize
        text_indices, positions = expand_ranges(
            text_offsets[:-1], np.maximum(np.diff(text_offsets) - length + 1, 0)
        )
        seeds = hash_ngrams(word_hashes, length)[positions]
        buckets = ((seeds >> 32) % wanted.stop).astype(np.min_scalar_type(wanted.stop))
        order = np.flatnonzero(buckets % wanted.step == wanted.start)
        order = order[buckets[order].argsort(kind="stable")]
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        doc_ids = batch["doc"].to_numpy()[text_indices[order]]
        offsets = np.append(starts, len(order))
        columns = [
            bucket_ids.astype(np.int64),
            to_binary_array(seeds[order], offsets),
            to_binary_array(doc_ids, offsets),
        ]
        yield pa.record_batch(columns, ["bucket", "seeds", "docs"])


def _shared(bucket: pa.Table) -> pa.Table:
    seeds, doc_ids = (
        flatten_binary(bucket[name].combine_chunks())[0].view("<i8")
        for name in ("seeds", "docs")
    )
    order = seeds.argsort()
    is_repeat = np.diff(seeds[order]) == 0
    order = order[np.append(is_repeat, False) | np.append(False, is_repeat)]
    order = order[np.lexsort((doc_ids[order], seeds[order]))]
    duplicate_indices = np.flatnonzero(
        (np.diff(seeds[order]) == 0) & (np.diff(doc_ids[order]) == 0)
    )
    order = np.delete(order, duplicate_indices)
    _, first_indices, counts = np.unique(
        seeds[order], return_index=True, return_counts=True
    )
    records = np.empty(len(order), SHARED_SEED_DTYPE)
    doc_frequencies = np.repeat(counts, counts)
    records["seed"], records["level"], records["seen"] = (
        seeds[order],
        np.log2(doc_frequencies),
        True,
    )
    records["seen"][first_indices] = False

    records = records[doc_frequencies > 1]
    doc_ids = doc_ids[order][doc_frequencies > 1]
    doc_order = doc_ids.argsort()
    unique_doc_ids, starts = np.unique(doc_ids[doc_order], return_index=True)
    offsets = np.append(starts, len(doc_ids)) * SHARED_SEED_DTYPE.itemsize
    return pa.table(
        {
            "doc": unique_doc_ids,
            "shared": to_binary_array(records.take(doc_order).view(np.uint8), offsets),
        }
    )
