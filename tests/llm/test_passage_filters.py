"""Tests that prefilters prune false candidates before alignment without losing true matches."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import alignment, fuzzy_passages
from candlewick.llm.chaining import find_common_runs
from candlewick.llm.passage_settings import PassageSettings
from candlewick.llm.shared_seeds import SHARED_SEED_DTYPE

DEFAULTS = PassageSettings()


def make_region(words: list[int]) -> dict:
    codes = np.array(words, "<u4")
    row = {"doc": 1, "version": 0, "first": 0, "words": codes.tobytes(), "codes": codes}
    seeds = np.pad(fuzzy_passages._hash_row_ngrams(row, 3), (0, 2))
    return row | {"seeds": seeds, "stays": bytearray([1] * len(words))}


def keys(words: list[int], frequent_positions: list[int]) -> set[int]:
    """Return a text's blocking keys when the seeds at these positions each occur in ~1,000 texts."""
    row = make_region(words)
    shared_seeds = np.array(
        [(seed, 10, True) for seed in row["seeds"][frequent_positions]],
        SHARED_SEED_DTYPE,
    )
    row |= {"shared": [shared_seeds.tobytes()], "passages": None}
    return {
        seed
        for region in fuzzy_passages._extract_text_regions(row, DEFAULTS)
        for seed in region[5]
    }


def test_skips_alignment_when_overlap_is_below_min_passage_length(monkeypatch):
    aligned = []
    monkeypatch.setattr(
        fuzzy_passages,
        "_align",
        lambda region, *_: aligned.append(region["words"]) or (),
    )
    regions = [
        make_region([1] * 30 + [7] * length + [2] * 30) for length in (45, 49, 50, 49)
    ]
    list(
        fuzzy_passages._passages_from(
            make_region([3] * 30 + [7] * 45), regions, DEFAULTS
        )
    )
    assert aligned == [regions[2]["words"]]


def test_anchor_between_unrelated_words_is_not_extended(monkeypatch):
    monkeypatch.setattr(alignment, "_fronts", None)
    words = [1] * 30 + [7] * 45 + [2] * 30
    source = [3] * 30 + [7] * 44 + [4] * 30
    assert not list(
        alignment.align_around_anchors(
            words, source, find_common_runs(words, source, 4), 50, 0.8
        )
    )


def test_frequent_words_between_separators_produce_no_blocking_keys():
    table_words = [word for cell in range(1, 200) for word in (0, cell)]
    assert not keys(table_words, list(range(0, len(table_words) - 2, 2)))


def test_frequent_passage_keeps_intact_seeds_as_keys_after_edits():
    rng, words = random.Random(0), list(range(50))
    for _ in range(300):
        edit_positions = set(rng.sample(range(1, 49), 10))
        intact_positions = [
            pos for pos in range(48) if edit_positions.isdisjoint(range(pos, pos + 3))
        ]
        assert keys(words, intact_positions) == set(
            make_region(words)["seeds"][intact_positions]
        )


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.sampled_from([0.5, 0.8, 0.95]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_passage_end_mask_matches_brute_force(draws, identity):
    positions = np.flatnonzero(draws)
    expected = [
        any(
            first // 30 == last // 30
            and 12 <= last - first + 1 <= (j - i + 1) / identity + 1e-9
            for i, first in enumerate(positions[:j])
        )
        for j, last in enumerate(positions)
    ]
    actual = fuzzy_passages._passage_end_mask(
        positions, positions // 30, PassageSettings(12, identity)
    )
    assert actual.tolist() == expected
