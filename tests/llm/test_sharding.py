"""Test best-fit-decreasing sharding against a reference that packs one group at a time."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlewick.frames import create_report_frame
from candlewick.llm import sharding
from candlewick.llm.bin_packing import best_fit_decreasing, pack_into_bins
from candlewick.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, make_texts_df


def reference_best_fit(sizes, capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_bin_contents(runs) -> list[list[int]]:
    bins = defaultdict(list)
    for run in runs:
        bins[run.bin] += [run.size] * (run.end - run.first)
    return [bins[bin_id] for bin_id in range(len(bins))]


@given(st.lists(st.integers(1, 60), max_size=150), st.integers(1, 100))
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    runs = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    assert get_bin_contents(runs) == reference_best_fit(sizes, capacity)


@given(st.lists(st.integers(1, 10**6), max_size=60), st.integers(1, 20))
@settings(deadline=None, database=None)
def test_packs_all_items_within_bin_limit(sizes, max_bins):
    packed = get_bin_contents(pack_into_bins(list(Counter(sizes).items()), max_bins))
    assert len(packed) <= max_bins
    assert sorted(size for items in packed for size in items) == sorted(sizes)


def test_tree_stays_shallow_with_many_open_bins():
    histogram = [(size, 1) for size in range(1, 10_000)]
    assert len(get_bin_contents(best_fit_decreasing(histogram, 10_000))) == 5000


def test_shard_assignment_matches_reference_group_packing(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(sharding, "_CELL_ROWS", 10)
    monkeypatch.setattr(sharding, "_STRETCH", 8)
    texts = [f"{n:03}" for n in range(200)] + [
        make_random_text(n % 40, n % 40) for n in range(90)
    ]
    sizes, bins = Counter(), defaultdict(Counter)
    for row in assign_shards(make_texts_df(spark, texts), capacity=500).collect():
        sizes[texts[row.doc_id]] += len(texts[row.doc_id].encode()) + 1
        bins[row.shard][texts[row.doc_id]] += row.size
    actual = [sorted(bins[shard].values(), reverse=True) for shard in range(len(bins))]
    assert actual == reference_best_fit(sizes.values(), 500) and len(sizes) == len(
        set(texts)
    )


def test_oversized_group_gets_own_shard_and_others_are_balanced(spark):
    texts = [make_random_text(0)] * 400 + [
        make_random_text(seed, seed % 90 + 1) for seed in range(1, 800)
    ]
    shard_sizes, slots = Counter(), defaultdict(list)
    for row in assign_shards(make_texts_df(spark, texts), shards=16).collect():
        shard_sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert len(slots[0]) == 400 and sorted(shard_sizes) == list(range(16))
    other_sizes = [shard_sizes[shard] for shard in range(1, 16)]
    assert max(other_sizes) < 1.02 * min(other_sizes)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_assigns_unique_slot_to_every_edge_case_row(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]), (3, "one"), (None, None)]
    conflicting_columns = dict.fromkeys(["size", "shard", "slot", "group"], lit("x"))
    docs = create_report_frame(spark, rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    assignments = assign_shards(docs, shards=3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    assert len({(row.shard, row.slot) for row in assignments}) == len(rows)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    texts = [make_random_text(seed, seed) for seed in range(60)]
    docs = make_texts_df(spark, texts).withColumn("slot", lit("old"))
    assignments = assign_shards(docs, shards=3)
    write_shards(docs, assignments, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert written == [
        texts[row.doc_id] for row in assignments.orderBy("shard", "slot").collect()
    ]
    with pytest.raises(ValueError, match="share an id"):
        write_shards(docs, assignments.union(assignments), f"{tmp_path}/other")


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_texts_df(spark, []), shards=4).collect() == []


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 5}, {"shards": 0}])
def test_requires_exactly_one_of_capacity_or_shards(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_texts_df(spark, []), **limits)
