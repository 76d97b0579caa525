"""Tests for multi-pass fuzzy passage search and cleanup of its intermediate files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from candlewick.llm import fuzzy_passages
from candlewick.llm.passages import remove_repeated_passages
from candlewick.scratch import new_folder
from tests.llm.corpus import make_random_text, make_texts_df


def test_multi_pass_search_removes_all_copies_and_deletes_staged_seeds(
    spark, monkeypatch
):
    # The passages and their corrupted copies are synthetic test data.
    passages = [
        [f"p{passage_id}w{pos}" for pos in range(50)] for passage_id in range(8)
    ]
    copies = [
        [word + "x" * (pos % 5 == 2) for pos, word in enumerate(passage)]
        for passage in passages
    ]
    texts = [" ".join(passage) for passage in passages + copies]
    original_passes = fuzzy_passages._passes
    monkeypatch.setattr(
        fuzzy_passages, "_passes", lambda key, *_: original_passes(key, size=5, room=2)
    )
    scratch_dir = Path(urlparse(new_folder(spark, "probe")).path).parents[1]
    existing_paths = set(scratch_dir.glob("*/shared"))

    rows = sorted(remove_repeated_passages(make_texts_df(spark, texts)).collect())
    assert [row.text for row in rows] == texts[:8] + [""] * 8
    assert [passage.source_id for row in rows for passage in row.passages] == list(
        range(8)
    )
    assert set(scratch_dir.glob("*/shared")) == existing_paths


def test_staged_word_hashes_are_deleted_after_search(spark):
    scratch_dir = Path(urlparse(new_folder(spark, "probe")).path).parents[1]
    existing_paths = set(scratch_dir.glob("*/words"))
    result_df = remove_repeated_passages(
        make_texts_df(spark, [make_random_text(1, 60)] * 2)
    )
    assert set(scratch_dir.glob("*/words")) == existing_paths
    assert [row.removed_words for row in sorted(result_df.collect())] == [0, 60]
