"""Test SimHash fingerprints and bit-sliced search against a brute-force Python reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from candlewick.frames import create_report_frame
from candlewick.llm.simhash import find_pairs_within_radius, key_masks, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    groups_by_brute_force,
    make_random_text,
    make_texts_df,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_search_matches_hamming_distance(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(333)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in flip_masks]
    spans = [sorted(rng.choices(range(334), k=2)) for _ in fingerprints]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    batches = find_pairs_within_radius(signed_fingerprints, *np.array(spans).T, radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    candidates = [(i, j) for i, span in enumerate(spans) for j in range(*span)]
    distances = {
        (i, j): (fingerprints[i] ^ fingerprints[j]).bit_count() for i, j in candidates
    }
    assert sorted(actual) == [pair for pair in candidates if distances[pair] <= radius]


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**3, 4), (10**9, 10), (10**11, 20)]
)
def test_at_least_one_key_matches_after_any_three_bit_flips(fingerprints, tables):
    masks = key_masks(3, fingerprints)
    assert len(masks) == tables
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("tile_rows", [5, 8192])
def test_groups_match_brute_force(spark, tile_rows, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts, mutated_words = [
        *EDGE_CASE_TEXTS,
        "two words",
        make_random_text(1, 70_000),
    ], words(0, 250)
    for step in range(150):
        mutated_words[step * 37 % 250] = f"edit{step}"
        texts.append(" ".join(mutated_words))
    texts += [make_random_text(seed % 20) for seed in range(50)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = groups_by_brute_force(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    rows = sorted(
        simhash_groups(make_texts_df(spark, texts), tile_rows=tile_rows).collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == roots
    assert [row.doc_id for row in rows if row.kept] == sorted(set(roots))


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a b c"), (5, "A b c"), (5, "A b c"), (7, "a\tb\nc"), (9, "other")]
    conflicting_columns = dict.fromkeys(
        ["node", "fingerprint", "bucket", "kept"], lit("x")
    )
    docs = create_report_frame(spark, rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    groups = (
        simhash_groups(docs).orderBy("doc_id").select("component_id", "kept").collect()
    )
    assert groups == [(5, False), (5, True), (5, True), (5, False), (9, True)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(make_texts_df(spark, [])).collect() == []
