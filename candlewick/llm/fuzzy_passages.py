"""Fuzzy-match the words not yet removed against every earlier text that could contain them.

Every short word n-gram is a seed, and an edit changes only the seeds that it overlaps. A passage
therefore lies in a *region* dense with shared seeds, in both its text and its source (Jokinen and
Ukkonen, 1991). Regions are joined on their *keys*, the seeds that could be a passage's rarest, or
on the longer runs containing them. Identical source regions are deduplicated, keeping the first.
No other candidate source is dropped, so the cost is quadratic in the number of distinct regions
dense with the same seeds. These pairs are never materialized as rows: each source is replicated to
the *tiles* of query regions that share one of its keys, and is matched locally there.

Each step shuffles in multiple passes, so that no pass uses much more disk than the input texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.frames import union_all
from candlewick.llm.alignment import Passage, align_around_anchors, align_chain
from candlewick.llm.batches import (
    flatten_binary,
    slice_by_size,
    expand_ranges,
    split_batches,
)
from candlewick.llm.chaining import select_best_chains, find_common_runs
from candlewick.llm.passage_settings import PassageSettings
from candlewick.llm.seeds import hash_ngrams
from candlewick.llm.shared_seeds import SHARED_SEED_DTYPE, find_shared_seeds
from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage, stage_parts

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
        "source_end": pa.int32(),
        "identity": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int64(), "passage": PASSAGE_TYPE}
)
_REGION_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "version": pa.int64(),
        "first": pa.int32(),
        "words": pa.binary(),
        "stays": pa.binary(),
        "seed": pa.list_(pa.int64()),
    }
)
# Approximate number of query words a task holds in memory while streaming their sources.
_TILE_WORDS = 500_000
# Up to this many regions with the same most frequent key share a tile and one copy of each source.
_REGIONS_PER_GROUP = 16
# Size of the hash bitmap of a source's runs, large enough to keep collisions rare.
_HASH_SLOTS = 1 << 22
_ROUNDING_TOLERANCE = 1e-3
# Shuffles up to this size are not worth splitting into passes.
_MIN_PASS_BYTES = 64 * 1024 * 1024
# Estimated shuffle size of one key.
_KEY_BYTES = 40


class _Region(NamedTuple):
    """A span of a text, with its ``keys`` and their frequency ``levels``.

    ``lone`` holds the positions of keys that could be rarer than every intact run of a passage.
    ``runs`` holds the positions of shared intact runs that contain a key.
    """

    doc: int
    version: int
    first: int
    words: bytes
    stays: bytes | None
    keys: np.ndarray
    levels: np.ndarray
    lone: np.ndarray
    runs: np.ndarray


def find_remaining_passages(
    texts: DataFrame, removed: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return one row per ``passage`` with words not covered by its text's ``passages`` in ``removed``.

    ``texts`` holds binary-encoded ``words``. Both inputs and the result identify a text by ``doc``
    and ``version``, which distinguishes rows with the same id.
    """
    spark = texts.sparkSession
    text_bytes = _sum_column(texts, F.length("words"))
    max_pass_bytes = max(text_bytes * 3 // 4, _MIN_PASS_BYTES)
    # A text's shared seeds take about as many bytes as its words.
    parts = _build_region_parts(
        texts,
        removed,
        _passes(xxhash64("doc"), 2 * text_bytes, max_pass_bytes),
        settings,
    )
    regions = stage_parts(spark, parts, "regions")
    regions = regions.withColumn("before", concat(array(lit(0).cast("long")), "seed"))
    search = partial(_search_partition, settings=settings)
    schema = from_arrow_schema(_RESULT_SCHEMA)
    result_parts = (
        tiles_df.mapInArrow(search, schema)
        for tiles_df in _join_candidate_sources(regions, max_pass_bytes)
    )
    return stage_parts(spark, result_parts, "remaining")


def _sum_column(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def _passes(key: Column, size: int, room: int) -> list[Column]:
    """Return filters on a uniform key that split ``size`` bytes into passes of up to ``room`` bytes."""
    num_passes = size // room + 1
    return [pmod(key, lit(num_passes)) == pass_idx for pass_idx in range(num_passes)]


def _build_region_parts(
    texts: DataFrame,
    removed: DataFrame,
    pass_filters: list[Column],
    settings: PassageSettings,
) -> Iterator[DataFrame]:
    """Yield regions with unique ids. Both joins use only ``doc``, so the words are shuffled once."""
    shared_seeds_df = find_shared_seeds(texts, settings.dense_seed_words)
    removed_by_doc_df = removed.groupBy("doc").agg(
        collect_list(struct("version", "passages")).alias("cuts")
    )
    version_entry = get(
        F.filter("cuts", lambda entry: entry["version"] == col("version")), 0
    )
    extract = partial(_extract_regions, settings=settings)
    schema = from_arrow_schema(_REGION_SCHEMA)
    for pass_idx, pass_filter in enumerate(pass_filters):
        joined_df = texts.where(pass_filter).join(
            shared_seeds_df.where(pass_filter), "doc"
        )
        joined_df = joined_df.join(removed_by_doc_df.where(pass_filter), "doc", "left")
        joined_df = joined_df.withColumn("passages", version_entry["passages"]).drop(
            "cuts"
        )
        region_id = monotonically_increasing_id() * len(pass_filters) + pass_idx
        yield joined_df.mapInArrow(extract, schema).withColumn("region", region_id)


def _join_candidate_sources(regions: DataFrame, room: int) -> Iterator[DataFrame]:
    """Yield tiles of query regions, each followed by its candidate sources and their join keys."""
    spark = regions.sparkSession
    queries_df, sources_df = regions.where("stays is not null"), regions.where(
        "stays is null"
    )
    num_words = _sum_column(queries_df, F.length("stays"))
    num_tiles = num_words // _TILE_WORDS + 2 * spark.sparkContext.defaultParallelism
    queries_df = _assign_tiles(queries_df, num_tiles)
    key_filters = _passes(
        xxhash64("seed"), _KEY_BYTES * _sum_column(regions, F.size("seed")), room
    )
    parts = [
        stage_parts(spark, _wanted(queries_df, sources_df, key_filter), "wanted")
        for key_filter in key_filters
    ]

    sources_by_hash = sources_df.groupBy(sha2("words", 256))
    earliest_df = sources_by_hash.agg(
        min_by("region", struct("doc", "first")).alias("region")
    )
    routing_df = union_all(parts).join(earliest_df, "region", "left_semi")
    routing_df = routing_df.groupBy("region").agg(
        _collect_array_union("seed"), _collect_array_union("tiles")
    )
    candidates_df = stage(
        sources_df.drop("seed", "before").join(routing_df, "region"), "guests"
    )
    shuffle_bytes = _sum_column(
        candidates_df, F.size("tiles").cast("long") * F.length("words")
    )
    candidates_df = candidates_df.withColumn("tile", explode("tiles")).drop("tiles")
    combined_df = queries_df.drop("before").unionByName(candidates_df).drop("region")
    for pass_filter in _passes(col("tile"), shuffle_bytes, room):
        partitioned_df = combined_df.where(pass_filter).repartitionById(
            num_tiles, "tile"
        )
        yield partitioned_df.sortWithinPartitions(
            "tile", col("stays").isNull(), "doc", "first", "version"
        )


def _assign_tiles(searched: DataFrame, num_tiles: int) -> DataFrame:
    """Assign each region a ``tile`` by its first key, salting skewed keys to keep groups small."""
    searched = searched.withColumn("kin", col("seed")[0])
    weight = greatest(
        F.count("*") / _REGIONS_PER_GROUP, 8 * F.sum(F.length("stays")) / _TILE_WORDS
    )
    skewed_keys_df = (
        searched.groupBy("kin").agg(ceil(weight).alias("bunches")).where("bunches > 1")
    )
    salt = coalesce(pmod(F.hash("doc", "first"), col("bunches")), lit(0))
    tile_id = pmod(F.hash("kin") + salt, lit(num_tiles)).cast("int")
    return (
        join_lookup(searched, skewed_keys_df, ["kin"])
        .withColumn("tile", tile_id)
        .drop("kin", "bunches")
    )


def _wanted(
    searched: DataFrame, sources: DataFrame, pass_filter: Column
) -> Iterator[DataFrame]:
    """Map each source ``region`` to the ``tiles`` that need it and the matching ``seed`` values.

    Tiles are aggregated to one row per key, so the join returns at most one row per source key.
    The result is yielded as a single part, so those rows are released once it is staged.
    """

    def needs_source(tile: Column) -> Column:
        """Require a later document, and skip regions that already join on the preceding key."""
        starts_match = (tile["before"] == 0) | (tile["before"] != col("before"))
        return starts_match & (tile["last_doc"] > col("doc"))

    keys = inline(arrays_zip("seed", "before"))
    pass_filter = pass_filter & (col("seed") != 0)
    previous_key = when(F.min("before") == F.max("before"), F.min("before")).otherwise(
        0
    )
    tile_index = (
        searched.select("tile", "doc", keys).where(pass_filter).groupBy("seed", "tile")
    )
    tile_index = tile_index.agg(
        F.max("doc").alias("last_doc"), previous_key.alias("before")
    ).groupBy("seed")
    tile_index = tile_index.agg(
        collect_list(struct("tile", "last_doc", "before")).alias("askers")
    )
    matched_df = join_lookup(
        sources.select("region", "doc", keys).where(pass_filter),
        tile_index,
        ["seed"],
        "inner",
    )
    matched_df = matched_df.withColumn(
        "tiles", F.filter("askers", needs_source)["tile"]
    ).where(F.size("tiles") > 0)
    yield matched_df.groupBy("region").agg(
        collect_set("seed").alias("seed"), _collect_array_union("tiles")
    )


def _collect_array_union(array_col: str) -> Column:
    return array_distinct(flatten(collect_list(array_col))).alias(array_col)


def _extract_regions(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "words"):
        regions = (
            region
            for row in batch.to_pylist()
            for region in _extract_text_regions(row, settings)
        )
        records = [
            (*region[:5], _build_join_keys(region, settings)) for region in regions
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_REGION_SCHEMA))
        )


def _extract_text_regions(row: dict, settings: PassageSettings) -> Iterator[_Region]:
    """Yield a text's source regions, then its query regions with a mask of their remaining words."""
    words = np.frombuffer(row["words"], "<u4")
    seed_length = settings.dense_seed_words
    if len(words) < settings.min_identity * settings.min_words - _ROUNDING_TOLERANCE:
        return
    remaining_mask = np.full(len(words), len(words) >= settings.min_words)
    for passage in row["passages"] or ():
        remaining_mask[passage["start"] : passage["end"]] = False
    shared = np.frombuffer(b"".join(row["shared"]), SHARED_SEED_DTYPE)
    shared, hashes = shared.take(shared["seed"].argsort()), _hash_row_ngrams(
        row, seed_length
    )
    shared = shared.take(shared["seed"].searchsorted(hashes), mode="clip")
    starts = np.flatnonzero(shared["seed"] == hashes)
    if len(starts) < max(
        settings.spared_runs(seed_length, settings.min_words) - _ROUNDING_TOLERANCE, 1
    ):
        return
    seeds, levels, seen = (shared[name][starts] for name in SHARED_SEED_DTYPE.names)

    # Dropping seeds never makes a range dense, so each step checks only the previous step's output.
    dense = np.arange(len(starts))
    for query_mask in (None, remaining_mask) if remaining_mask.any() else (None,):
        dense = dense if query_mask is None else dense[seen[dense]]
        candidates = dense = dense[
            _dense_run_mask(starts[dense], seed_length, query_mask, settings)
        ]
        is_key, is_standalone = np.zeros((2, len(starts)), bool)
        while (
            len(candidates)
            and (
                is_anchored := _anchored_seed_mask(
                    starts[candidates], query_mask, settings
                )
            ).any()
        ):
            is_rarest = levels[candidates] == levels[candidates].min()
            is_key[candidates[is_rarest & is_anchored]] = True
            is_standalone[
                candidates[
                    is_rarest
                    & _supported_seed_mask(starts[candidates], ~is_rarest, settings)
                ]
            ] = True
            candidates = candidates[~is_rarest]
            candidates = candidates[
                _dense_run_mask(starts[candidates], seed_length, query_mask, settings)
            ]
        if not is_key.any():
            return
        is_boundary = np.diff(starts[dense]) > settings.longest_gap + seed_length
        for segment in np.split(dense, np.flatnonzero(is_boundary) + 1):
            if not is_key[segment].any():
                continue
            region_start = max(starts[segment[0]] - settings.loose_end, 0)
            span = slice(
                region_start, starts[segment[-1]] + seed_length + settings.loose_end
            )
            mask = None if query_mask is None else query_mask[span].tobytes()
            key_indices = segment[is_key[segment]]
            offsets = starts[segment] - region_start
            has_key = is_key[segment[:-1]] | is_key[segment[1:]]
            positions = (
                offsets[is_standalone[segment] & is_key[segment]],
                offsets[:-1][has_key & (offsets[1:] - offsets[:-1] == 1)],
            )
            region = (
                row["doc"],
                row["version"],
                region_start,
                words[span].tobytes(),
                mask,
            )
            yield _Region(*region, seeds[key_indices], levels[key_indices], *positions)


def _build_join_keys(region: _Region, settings: PassageSettings) -> np.ndarray:
    """Return the region's most frequent key, followed by the hashes used as its join keys.

    Only ``lone`` keys are joined on directly. Any other key lies in an intact run of its passage,
    which far fewer texts share by chance. Each hash is preceded by the hash one word earlier, or
    by 0, and these pairs are deduplicated so that repetitive text does not emit them again.
    """
    codes = np.frombuffer(region.words, "<u4")
    seed_hashes, run_hashes = (
        hash_ngrams(codes, n)
        for n in (settings.dense_seed_words, settings.intact_words)
    )
    join_keys = np.zeros(2 * len(codes) + 3, np.int64)
    join_keys[0] = region.keys[region.levels == region.levels.max()].min()
    join_keys[2 + region.lone] = seed_hashes[region.lone]
    join_keys[3 + len(codes) + region.runs] = run_hashes[region.runs]
    indices = join_keys.nonzero()[0]
    indices = indices[
        np.unique(join_keys[indices] ^ join_keys[indices - 1] >> 1, return_index=True)[
            1
        ]
    ]
    keep_mask = np.zeros(len(join_keys), bool)
    keep_mask[indices] = keep_mask[indices - 1] = True
    return join_keys[keep_mask]


def _dense_run_mask(
    starts: np.ndarray,
    length: int,
    stays: np.ndarray | None,
    settings: PassageSettings,
    text_indices: np.ndarray | int = 0,
) -> np.ndarray:
    """Flag runs in a range that has enough runs for a passage and at least one remaining word.

    For concatenated texts, ``text_indices`` identifies the text of each run.
    """
    count = len(starts)
    min_intact_runs = partial(settings.spared_runs, length)
    threshold = min_intact_runs(settings.min_words) - _ROUNDING_TOLERANCE
    if count < threshold:
        return np.zeros(count, bool)
    indices = np.arange(count)
    segment_ids = np.zeros(count, np.int64)
    (starts[1:] - starts[:-1] > settings.longest_gap + length).cumsum(
        out=segment_ids[1:]
    )
    deficit = min_intact_runs(starts) + (
        (text_indices + segment_ids) * (count + length) - indices
    )
    slack = 1 - min_intact_runs(length) + _ROUNDING_TOLERANCE
    range_starts = np.maximum.accumulate(deficit).searchsorted(deficit - slack)
    is_valid_end = indices - range_starts >= threshold - 1
    if not is_valid_end.any():
        return is_valid_end
    if stays is not None:
        remaining_cumsum = np.zeros(len(stays) + 1, np.int64)
        stays.cumsum(out=remaining_cumsum[1:])
        is_valid_end &= (
            remaining_cumsum[starts + length] > remaining_cumsum[starts[range_starts]]
        )
    return (
        np.minimum.accumulate(np.where(is_valid_end, range_starts, count)[::-1])[::-1]
        <= indices
    )


def _anchored_seed_mask(
    starts: np.ndarray, stays: np.ndarray | None, settings: PassageSettings
) -> np.ndarray:
    """Flag seeds near a dense range of the longer intact runs that every passage contains.

    Such a run is two consecutive seeds, which is rare in texts that share only a separator and a
    vocabulary. As in ``_align``, the runs must span a remaining word.
    """
    if settings.intact_words == settings.dense_seed_words:
        return np.ones(len(starts), bool)
    runs = starts[:-1][starts[1:] - starts[:-1] == 1]
    runs = runs[_dense_run_mask(runs, settings.intact_words, stays, settings)]
    max_gap = settings.longest_gap
    return runs.searchsorted(starts - max_gap) < runs.searchsorted(
        starts + max_gap, "right"
    )


def _supported_seed_mask(
    starts: np.ndarray, eligible: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Flag seeds in a range whose ``eligible`` seeds form enough intact runs for a passage."""
    if settings.intact_words == settings.dense_seed_words:
        return np.ones(len(starts), bool)
    min_intact_runs = partial(settings.spared_runs, settings.intact_words)
    run_cumsum = np.zeros(len(starts))
    (eligible[1:] & eligible[:-1] & (starts[1:] - starts[:-1] == 1)).cumsum(
        out=run_cumsum[1:]
    )
    threshold = min_intact_runs(settings.min_words) - _ROUNDING_TOLERANCE
    if run_cumsum[-1] < threshold:
        return np.zeros(len(starts), bool)
    deficit = min_intact_runs(starts) - run_cumsum
    slack = _ROUNDING_TOLERANCE - min_intact_runs(settings.dense_seed_words)
    range_starts = np.maximum.accumulate(deficit).searchsorted(deficit - slack)
    range_starts[run_cumsum - run_cumsum[range_starts] < threshold] = len(starts)
    return np.minimum.accumulate(range_starts[::-1])[::-1] <= np.arange(len(starts))


def _passage_end_mask(
    places: np.ndarray, text_indices: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Flag shared words that could end a passage meeting the minimum length and identity.

    The texts are concatenated, and ``text_indices`` identifies the text of each word.
    """
    places = places + text_indices * math.ceil(len(places) / settings.min_identity)
    surplus = np.arange(len(places)) - settings.min_identity * places
    start_counts = np.searchsorted(places, places - settings.min_words + 1, "right")
    min_surplus = np.append(np.inf, np.minimum.accumulate(surplus))[start_counts]
    return surplus - min_surplus >= settings.min_identity - 1 - _ROUNDING_TOLERANCE


def _hash_row_ngrams(row: dict, length: int) -> np.ndarray:
    return hash_ngrams(np.frombuffer(row["words"], "<u4"), length)


def _search_partition(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Search a partition, buffering the small output because the input grows with the corpus."""
    return prefetch_batches(_search_tiles(batches, settings))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    current_tile_id = None
    queries = []
    matcher = None
    bitmap = np.zeros(_HASH_SLOTS, bool)
    for batch in split_batches(batches, "words"):
        records = []
        groups = groupby(
            _rows(batch, settings), lambda row: (row["tile"], row["stays"] is None)
        )
        for (tile_id, is_source), rows in groups:
            if tile_id != current_tile_id:
                current_tile_id = tile_id
                queries = []
                matcher = None
            if not is_source:
                queries += (
                    _copy_search_region(row, settings.dense_seed_words) for row in rows
                )
                continue
            matcher = matcher or _build_candidate_matcher(queries)
            for source, later_regions in matcher(list(rows)):
                if candidates := _filter_by_intact_runs(
                    source, later_regions, bitmap, settings
                ):
                    records += _passages_from(source, candidates, settings)
        yield pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_RESULT_SCHEMA))
        )


def _rows(batch: pa.RecordBatch, settings: PassageSettings) -> Iterator[dict]:
    """Yield each region in a batch with its ``keys`` and the hash ``slots`` of its intact runs."""
    (data, byte_offsets), run_length = (
        flatten_binary(batch["words"]),
        settings.intact_words,
    )
    codes = data.view("<u4")
    keys = batch["seed"].values.to_numpy()
    slots = hash_ngrams(codes, run_length) & _HASH_SLOTS - 1
    spans = (
        pairwise(offsets.tolist())
        for offsets in (byte_offsets // codes.itemsize, batch["seed"].offsets)
    )
    for row, (start, end), (key_start, key_end) in zip(
        batch.drop_columns("seed").to_pylist(), *spans
    ):
        yield row | {
            "keys": keys[key_start:key_end],
            "slots": slots[start : end - run_length + 1],
        }


def _copy_search_region(row: dict, length: int) -> dict:
    """Copy a query region out of its batch's buffers, since it is held until the tile is finished."""
    return row | {
        "keys": row["keys"].copy(),
        "slots": row["slots"].copy(),
        "codes": np.frombuffer(row["words"], "<u4"),
        "seeds": np.append(
            _hash_row_ngrams(row, length), np.zeros(length - 1, np.int64)
        ),
        "stays": bytearray(row["stays"]),
    }


def _build_candidate_matcher(
    regions: list[dict],
) -> Callable[[list[dict]], Iterator[tuple[dict, list]]]:
    """Build a function that pairs each source with the later regions sharing any of its keys."""
    keys, region_indices = _flatten_region_keys(regions)
    order = keys.argsort()
    doc_ids = np.array([region["doc"] for region in regions])
    keys, offsets, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    region_indices = region_indices[order]

    def match_sources(sources: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
        source_keys, source_indices = _flatten_region_keys(sources)
        key_indices = keys[:-1].searchsorted(source_keys)
        is_match = keys[key_indices] == source_keys
        source_doc_ids = np.array([source["doc"] for source in sources])
        key_indices = key_indices[is_match]
        source_indices = source_indices[is_match]
        for chunk in slice_by_size(
            np.bincount(source_indices, counts[key_indices]), _TILE_WORDS
        ):
            key_slice = slice(*source_indices.searchsorted([chunk.start, chunk.stop]))
            range_indices, positions = expand_ranges(
                offsets[key_indices[key_slice]], counts[key_indices[key_slice]]
            )
            pair_sources = source_indices[key_slice][range_indices]
            pair_regions = region_indices[positions]
            pairs = np.sort(
                (pair_sources * len(regions) + pair_regions)[
                    doc_ids[pair_regions] > source_doc_ids[pair_sources]
                ]
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0].tolist()
            for source_idx, source_pairs in groupby(
                pairs, lambda pair: pair // len(regions)
            ):
                yield sources[source_idx], [
                    regions[pair % len(regions)] for pair in source_pairs
                ]

    return match_sources


def _flatten_region_keys(regions: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all regions and the region index of each key."""
    keys = [region["keys"] for region in regions]
    return np.concatenate(keys), np.repeat(np.arange(len(keys)), list(map(len, keys)))


def _filter_by_intact_runs(
    source: dict, regions: list[dict], bitmap: np.ndarray, settings: PassageSettings
) -> list[dict]:
    """Return regions that share enough intact runs with the source, spanning a remaining word.

    This prefilter is much cheaper than ``_align`` and no stricter. ``bitmap`` is clear on entry and exit.
    """
    run_length, candidates = settings.intact_words, []
    threshold = (
        settings.spared_runs(run_length, settings.min_words) - _ROUNDING_TOLERANCE
    )
    bitmap[source["slots"]] = True
    for region in regions:
        hits = bitmap.take(region["slots"]).nonzero()[0]
        if (
            len(hits) >= max(threshold, 1)
            and 1 in region["stays"][hits[0] : hits[-1] + run_length]
        ):
            candidates.append(region)
    bitmap[source["slots"]] = False
    return candidates


def _passages_from(
    source: dict, regions: list[dict], settings: PassageSettings
) -> Iterator[tuple]:
    """Align the source with the regions that pass the word overlap and seed density filters."""
    source_offset = source["first"]
    for region in _filter_by_seed_density(
        source, _filter_by_word_overlap(source, regions, settings), settings
    ):
        region_offset = region["first"]
        for match in _align(region, source, settings):
            source_span = (
                source["doc"],
                match.source_start + source_offset,
                match.source_end + source_offset,
            )
            passage = (
                match.start + region_offset,
                match.end + region_offset,
                *source_span,
                match.identity,
            )
            yield region["doc"], region["version"], passage


def _filter_by_word_overlap(
    source: dict, regions: list[dict], settings: PassageSettings
) -> list[dict]:
    """Return regions that share enough words with the source for a passage, ignoring word order."""
    codes = np.frombuffer(source["words"], "<u4")
    positions, region_indices = _held([region["codes"] for region in regions], codes, 1)
    return [
        regions[i]
        for i in sorted(
            set(
                region_indices[
                    _passage_end_mask(positions, region_indices, settings)
                ].tolist()
            )
        )
    ]


def _filter_by_seed_density(
    source: dict, regions: list[dict], settings: PassageSettings
) -> list[dict]:
    """Return regions in which both the source's seeds and its intact runs are dense."""
    if not regions:
        return []
    seed_length = settings.dense_seed_words
    starts, region_indices = _held(
        [region["seeds"] for region in regions],
        _hash_row_ngrams(source, seed_length),
        seed_length,
    )
    remaining_mask = np.frombuffer(
        b"".join([region["stays"] for region in regions]), bool
    )
    dense_regions = set(
        region_indices[
            _dense_run_mask(
                starts, seed_length, remaining_mask, settings, region_indices
            )
        ].tolist()
    )
    if dense_regions and settings.intact_words > seed_length:
        consecutive = np.flatnonzero(np.diff(starts) == 1)
        starts = starts[consecutive]
        region_indices = region_indices[consecutive]
        intact_mask = _dense_run_mask(
            starts, settings.intact_words, remaining_mask, settings, region_indices
        )
        dense_regions &= set(region_indices[intact_mask].tolist())
    return [regions[i] for i in sorted(dense_regions)]


def _held(
    texts: list[np.ndarray], run_hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and text index of each hit in the concatenated texts, including hash collisions."""
    num_slots = 1 << min((128 * len(run_hashes)).bit_length(), 24)
    bitmap = np.zeros(num_slots, bool)
    bitmap[run_hashes & num_slots - 1] = True
    starts = bitmap.take(np.concatenate(texts) & num_slots - 1).nonzero()[0]
    text_ends = np.array([len(text) for text in texts]).cumsum()
    text_indices = text_ends.searchsorted(starts, "right")
    in_bounds = starts + length <= text_ends[text_indices]
    return starts[in_bounds], text_indices[in_bounds]


def _align(region: dict, source: dict, settings: PassageSettings) -> Iterator[Passage]:
    """Align chains of common runs, then individually align each run that still has remaining words.

    Matched words are cleared from the region's ``stays`` mask in place, so later sources can skip them.
    """
    remaining_mask = np.frombuffer(region["stays"], bool)
    for length in sorted({1, min(2, settings.intact_words), settings.intact_words}):
        runs = _hash_row_ngrams(region, length)
        source_runs = _hash_row_ngrams(source, length)
        for probe, lookup, mask in (
            (runs, source_runs, remaining_mask),
            (source_runs, runs, None),
        ):
            lookup = np.sort(lookup)
            is_shared = (
                lookup.take(np.searchsorted(lookup, probe), mode="clip") == probe
            )
            if not _dense_run_mask(
                np.flatnonzero(is_shared), length, mask, settings
            ).any():
                return
    words, source_words = (
        np.frombuffer(row["words"], "<u4").tolist() for row in (region, source)
    )
    anchors = find_common_runs(words, source_words, settings.intact_words)
    for chain in select_best_chains(anchors, settings.longest_gap):
        for passage in align_chain(words, source_words, chain, settings.min_identity):
            if passage.end - passage.start >= settings.min_words:
                remaining_mask[passage.start : passage.end] = False
                yield passage
    remaining_anchors = (
        anchor for anchor in anchors if remaining_mask[anchor.start : anchor.end].any()
    )
    for passage in align_around_anchors(
        words,
        source_words,
        remaining_anchors,
        settings.min_words,
        settings.min_identity,
    ):
        remaining_mask[passage.start : passage.end] = False
        yield passage
