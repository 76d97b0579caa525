"""Tests that regions sharing a blocking key are grouped into tiles without materializing pairs."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.llm import fuzzy_passages, seeds
from tests.llm.test_passage_filters import DEFAULTS, make_region
from tests.shuffles import measure_shuffle_bytes


def test_shuffle_size_grows_at_most_linearly_with_regions_per_key(spark):
    def measure_join_shuffle(num_regions: int) -> int:
        regions_df = spark.range(0, num_regions, 1, 2).selectExpr(
            "id as region",
            "id as doc",
            "0L as version",
            "0 as first",
            "unhex(sha2(string(id), 256)) as words",
            "if(id % 2 = 1, unhex(repeat('01', 8)), null) as stays",
            "array(7L) as seed",
            "array(0L) as before",
        )
        tile_dfs = fuzzy_passages._join_candidate_sources(regions_df, room=10**9)
        return measure_shuffle_bytes(
            spark,
            lambda: [df.write.save(format="noop", mode="append") for df in tile_dfs],
        )

    assert measure_join_shuffle(8000) < 4.4 * measure_join_shuffle(2000)


def test_isolated_seed_next_to_removed_passage_is_not_aligned(monkeypatch):
    aligned = []
    monkeypatch.setattr(
        fuzzy_passages,
        "_align",
        lambda region, *_: aligned.append(region["words"]) or (),
    )
    passage = list(range(100, 160))
    tail = [1, 2, 3, 4]
    targets = [make_region([*passage, 8, *tail[:length]]) for length in (3, 4)]
    for target in targets:
        target["stays"][:60] = bytes(60)
    list(
        fuzzy_passages._passages_from(
            make_region([*passage, 9, *tail]), targets, DEFAULTS
        )
    )
    assert aligned == [targets[1]["words"]]


@pytest.mark.parametrize("length", [1, 3, 4])
@pytest.mark.parametrize("words", [0, 2, 4, 50])
def test_hash_ngrams_matches_hash_ranges(words, length):
    codes = np.random.default_rng(0).integers(0, 2**32, words, np.uint32)
    starts = np.arange(words - length + 1)
    expected = seeds.hash_ranges(codes, starts, starts + length)
    assert seeds.hash_ngrams(codes, length).tolist() == expected.tolist()
