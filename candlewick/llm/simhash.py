"""Find near-duplicate documents with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first, then bucketed so that any two within the Hamming radius share
a bucket (Manku et al., 2007). Each task stores a bucket's fingerprints as bit planes, 64
fingerprints per machine word, and counts differing bits for all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from candlewick.functions.names import column
from candlewick.llm.batches import slice_by_size, expand_ranges, utf8_bytes
from candlewick.llm.tiles import (
    SpanningForest,
    build_tile_pairs,
    get_tile_pair_layout,
    rebatch_by_tile_pair,
)
from candlewick.operators.components import connected_components
from candlewick.operators.lookup import join_lookup
from candlewick.scratch import stage

BITS = 64
HASH_SEED = 42

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_SHINGLE_BATCH_SIZE = 32_768
_BLOCK_BATCH_SIZE = 16_384
_PLANES_BETWEEN_CHECKS = 8
# Target bucket size for uniform fingerprints. Key length and table count grow until it is met.
_BUCKET_ROWS = 256
_MAX_MATCHING_PARTS = 4


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
    tile_rows: int = 8192,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` (a signed
    long), ``component_id`` (the group's minimum id) and ``kept`` (true for that id). Other columns
    are ignored. Texts are never truncated. Null and empty texts have fingerprint 0 and are linked
    like any other. A row with a null id connects its neighbours but is never kept. Empty input gives
    an empty result. ``tile_rows`` bounds how much of a bucket a task holds and never causes a
    missed link.
    """
    if shingle_words < 1 or not 0 <= radius < BITS // 2:
        raise ValueError(
            f"Shingles need a word, and the radius must be from 0 to {BITS // 2 - 1}"
        )
    fingerprint = simhash(utf8_bytes(text), shingle_words).alias("node")
    fingerprints = stage(
        docs.select(column(doc_id).alias("doc_id"), fingerprint), "fingerprints"
    )
    distinct = stage(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("least")), "distinct"
    )

    masks = enumerate(key_masks(radius, distinct.count()))
    bucket_keys = [
        xxhash64(lit(table), col("node").bitwiseAND(mask)) for table, mask in masks
    ]
    members = distinct.select(
        "node",
        explode(array(*bucket_keys)).alias("bucket"),
        lit(False).alias("visitor"),
    )
    edges = build_tile_pairs(members, tile_rows).mapInArrow(
        partial(_link_tile_pairs, radius=radius), "node long, root long"
    )
    components = connected_components(edges).join(distinct, "node")
    min_doc_ids = components.groupBy("root").agg(F.min("least").alias("leader"))
    node_labels = join_lookup(components, min_doc_ids, ["root"]).select(
        "node", "leader"
    )
    groups = distinct.join(node_labels, "node", "left").select(
        "node", coalesce("leader", "least").alias("component_id")
    )
    return join_lookup(fingerprints, groups, ["node"]).select(
        "doc_id",
        col("node").alias("fingerprint"),
        "component_id",
        coalesce(col("doc_id") == col("component_id"), lit(False)).alias("kept"),
    )


def simhash(text_bytes: Column, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(fingerprints, "long")(text_bytes)


def key_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Return bit masks (signed longs) such that fingerprints within the radius match under one.

    If two such fingerprints are split into ``radius + n`` parts, at least ``n`` parts are equal.
    """
    for matching_parts in range(1, _MAX_MATCHING_PARTS + 1):
        part_count = radius + matching_parts
        if fingerprint_count <= _BUCKET_ROWS * 2 ** (
            BITS * matching_parts // part_count
        ):
            break
    part_masks = [
        sum(1 << bit for bit in range(part, BITS, part_count))
        for part in range(part_count)
    ]
    masks = [sum(selected) for selected in combinations(part_masks, matching_parts)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within the Hamming radius, comparing each row with its candidate range."""
    planes = _bit_planes(fingerprints)
    first_blocks = starts // _LANES
    block_counts = np.where(ends > starts, (ends - 1) // _LANES - first_blocks + 1, 0)
    for row_slice in slice_by_size(block_counts, _BLOCK_BATCH_SIZE):
        probes, blocks = expand_ranges(first_blocks[row_slice], block_counts[row_slice])
        probes += row_slice.start
        skip_low = np.maximum(starts[probes] - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - ends[probes], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        remaining, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[remaining[matches]], blocks[remaining[matches]] * _LANES + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Check the Hamming distance between each probe and all lanes of its block at once.

    The counters are also bit-sliced, one word per binary digit, and are initialized to overflow
    just past the radius. A carry-save adder processes two planes at a time. A block is pruned once
    all its lanes have overflowed. Returns the remaining probe indices and their lane masks.
    """
    digit_count = max(radius.bit_length(), 1)
    initial_count = 2**digit_count - 1 - radius
    digits = [
        np.full_like(lane_masks, _ALL_LANES * (initial_count >> i & 1))
        for i in range(digit_count)
    ]
    remaining = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        digits[0], carry = digits[0] ^ partial_sum, (diff_a & diff_b) | (
            digits[0] & partial_sum
        )
        for i in range(1, digit_count):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            remaining, probes, blocks, lane_masks = (
                remaining[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            digits = [digit[active] for digit in digits]
    return remaining, lane_masks


def _link_tile_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_tile_pair(batches):
        nodes = batch["node"].to_numpy()
        rows = np.arange(len(batch))
        starts, *layout = get_tile_pair_layout(batch)
        right_starts, ends, is_self_pair = (
            np.repeat(part, layout[1] - starts) for part in layout
        )
        candidate_starts = np.where(
            rows < right_starts, np.where(is_self_pair, rows + 1, right_starts), ends
        )
        forest = SpanningForest(nodes)
        for left_rows, right_rows in find_pairs_within_radius(
            nodes, candidate_starts, ends, radius
        ):
            forest.link(left_rows, right_rows)
        roots = forest.roots()
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes where row ``b`` holds bit ``b`` of every fingerprint, 64 per word."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)
