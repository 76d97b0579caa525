"""Tests that passage search sends texts to Python workers in size-limited Arrow batches."""

from __future__ import annotations

from candlewick.llm import passages
from candlewick.llm.batches import SLICE_BYTES
from candlewick.llm.passage_settings import PassageSettings


def test_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    row_count, oversized_count = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_word_codes = passages._word_codes
    max_bytes = 2 * SLICE_BYTES

    def spy_word_codes(batches):
        batches = list(batches)
        row_count.add(sum(map(len, batches)))
        oversized_count.add(sum(batch.nbytes > max_bytes for batch in batches))
        return original_word_codes(iter(batches))

    monkeypatch.setattr(passages, "_word_codes", spy_word_codes)
    docs_df = spark.range(0, 200, 1, 1).selectExpr(
        "id as doc_id", "repeat('x', 50000 + id) as text"
    )
    original_conf = spark.conf.getAll
    passages.remove_repeated_passages(docs_df, PassageSettings(min_identity=1))
    assert (row_count.value, oversized_count.value) == (200, 0)
    assert spark.conf.getAll == original_conf
