"""Tests that searching a tile stays efficient regardless of the number of candidate sources."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import fuzzy_passages
from candlewick.llm.seeds import hash_ngrams
from candlewick.llm.shared_seeds import SHARED_SEED_DTYPE
from tests.llm.test_passage_filters import DEFAULTS, make_region

TILE_SCHEMA = pa.schema(
    {
        "tile": pa.int32(),
        "doc": pa.int64(),
        "version": pa.int64(),
        "first": pa.int32(),
        "words": pa.binary(),
        "stays": pa.binary(),
        "seed": pa.list_(pa.int64()),
    }
)
PASSAGE = list(range(1000, 1060))


def make_tile_member(
    doc_id: int, words: list[int], searched: bool = False, tile: int = 0
) -> dict:
    """Build a tile row for a region that uses all its seeds as blocking keys."""
    codes = np.array(words, "<u4")
    keep_mask = bytes([1] * len(words)) if searched else None
    return dict(
        zip(
            TILE_SCHEMA.names,
            (tile, doc_id, 0, 0, codes.tobytes(), keep_mask, hash_ngrams(codes, 3)),
        )
    )


def make_batch(*members: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(members), TILE_SCHEMA)


def find_links(batches) -> list[tuple[int, int]]:
    matches = pa.Table.from_batches(
        fuzzy_passages._search_partition(iter(batches), DEFAULTS)
    )
    return [(row["doc"], row["passage"]["source_id"]) for row in matches.to_pylist()]


def get_blocking_keys(words: list[int], levels: dict[int, int]) -> set[int]:
    """Return a text's blocking keys, given the frequency level of each shared seed by position."""
    row = make_region(words)
    shared_seeds = np.array(
        [(row["seeds"][pos], level, True) for pos, level in levels.items()],
        SHARED_SEED_DTYPE,
    )
    text_row = {
        "doc": 1,
        "version": 0,
        "words": row["words"],
        "shared": [shared_seeds.tobytes()],
    }
    batch = pa.RecordBatch.from_pylist([text_row | {"passages": None}])
    (regions,) = fuzzy_passages._extract_regions(iter([batch]), DEFAULTS)
    return {key for keys in regions["seed"].to_pylist() for key in keys[1:] if key}


def test_duplicated_texts_with_one_common_trigram_share_no_blocking_key():
    other_words = [*range(1, 30), *PASSAGE[20:23], *range(30, 58)]
    all_shared = dict.fromkeys(range(58), 1)
    assert get_blocking_keys(PASSAGE, all_shared).isdisjoint(
        get_blocking_keys(other_words, all_shared)
    )


def test_edited_copy_shares_blocking_key_with_source_for_any_rare_seeds():
    rng, source = random.Random(0), PASSAGE[:50]
    for _ in range(300):
        edit_positions = set(rng.sample(range(1, 49), 10))
        edited_copy = [
            pos if pos in edit_positions else word for pos, word in enumerate(source)
        ]
        rare_positions = rng.sample(range(48), rng.choice([1, 3, 20]))
        levels = {
            pos: rng.randint(1, 3) if pos in rare_positions else 9 for pos in range(48)
        }
        intact_levels = {
            pos: levels[pos]
            for pos in levels
            if edit_positions.isdisjoint(range(pos, pos + 3))
        }
        assert get_blocking_keys(source, levels) & get_blocking_keys(
            edited_copy, intact_levels
        )


def test_source_is_not_replicated_when_few_regions_share_its_key(spark):
    regions_df = spark.range(0, 200, 1, 2).selectExpr(
        "id as region",
        "id as doc",
        "0L as version",
        "0 as first",
        "unhex(sha2(string(id), 256)) as words",
        "if(id >= 20, unhex(repeat('01', 8)), null) as stays",
        "array(id % 20 + 1) as seed",
        "array(0L) as before",
    )
    (tiles_df,) = fuzzy_passages._join_candidate_sources(regions_df, room=10**9)
    assert sorted(row.doc for row in tiles_df.collect()) == list(range(200))


def test_sources_that_share_only_a_phrase_are_not_compared(monkeypatch):
    compared_ids = []
    original_passages_from = fuzzy_passages._passages_from

    def spy_passages_from(source, *args):
        compared_ids.append(source["doc"])
        return original_passages_from(source, *args)

    monkeypatch.setattr(fuzzy_passages, "_passages_from", spy_passages_from)
    unrelated_sources = [
        make_tile_member(doc_id, [*range(60), *PASSAGE[doc_id : doc_id + 6]])
        for doc_id in range(50)
    ]
    tile = make_batch(
        make_tile_member(99, PASSAGE, searched=True),
        *unrelated_sources,
        make_tile_member(50, PASSAGE),
    )
    assert find_links([tile]) == [(99, 50)]
    assert compared_ids == [50]


def test_search_consumes_all_sources_in_bounded_memory_before_yielding():
    memory_samples = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        yield make_batch(make_tile_member(99, PASSAGE, searched=True))
        for doc_id in range(40):
            yield make_batch(make_tile_member(doc_id, list(range(5000, 25_000))))
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)

    next(fuzzy_passages._search_partition(generate_batches(), DEFAULTS))
    assert len(memory_samples) == 40
    assert max(memory_samples) < 1_000_000


@pytest.mark.parametrize("rows", [1, 2, 3, 100])
@pytest.mark.parametrize("tile_words", [1, 10**6])
def test_copies_match_earliest_source_regardless_of_batch_boundaries(
    monkeypatch, rows, tile_words
):
    monkeypatch.setattr(fuzzy_passages, "_TILE_WORDS", tile_words)
    other_words = list(range(2000, 2060))
    edited_copy = [0 if pos % 5 == 2 else word for pos, word in enumerate(PASSAGE)]
    tiles = make_batch(
        *(
            make_tile_member(doc_id, words, True)
            for doc_id, words in [(2, PASSAGE), (7, edited_copy), (8, other_words)]
        ),
        *(
            make_tile_member(doc_id, words)
            for doc_id, words in enumerate([[5] * 60, other_words, PASSAGE, PASSAGE])
        ),
        make_tile_member(9, PASSAGE, True, tile=1),
        make_tile_member(3, PASSAGE, tile=1),
        make_tile_member(4, [6] * 60, tile=1),
    )
    batches = [tiles[start : start + rows] for start in range(0, len(tiles), rows)]
    assert find_links(batches) == [(8, 1), (7, 2), (9, 3)]
