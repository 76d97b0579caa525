"""Tests for mixture packing, checked against sequential deficit round-robin."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from candlewick.frames import create_report_frame
from candlewick.llm import packing
from candlewick.llm.offsets import with_offsets
from candlewick.llm.packing import assemble_sequences, pack_mixture
from candlewick.llm.tokenizer import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WINDOW = 100


@pytest.fixture(scope="module")
def path() -> str:
    return vocabulary_path("byte_bpe_50k.json")


def make_mixed_source_rows() -> list[tuple]:
    return [
        (doc_id, make_random_text(doc_id, 5 + doc_id % 60), "aaabbc"[doc_id % 6])
        for doc_id in range(150)
    ]


def collect_in_order(pieces_df) -> list:
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    starts = np.cumsum([0, *(row.length for row in rows)])
    positions = [(row.sequence_id, row.offset) for row in rows]
    assert positions == [divmod(start, WINDOW) for start in starts[:-1]]
    assert all(0 < row.length <= WINDOW - row.offset for row in rows)
    return rows


def test_pieces_reconstruct_documents_and_fill_sequences(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        *(make_random_text(seed) for seed in range(40)),
    ]
    rows = [
        (n, text, [None, "big", "big", f"rare{n}"][n % 4])
        for n, text in enumerate(texts)
    ]
    conflicting_cols = dict.fromkeys(["queue", "position", "ids", "_place"], lit("x"))
    pieces_df = pack_mixture(
        create_report_frame(spark, rows, SOURCE_DOCUMENT_SCHEMA).withColumns(
            conflicting_cols
        ),
        path,
        1,
        WINDOW,
    )
    pieces = collect_in_order(pieces_df)
    ids_by_doc = defaultdict(list)
    reference = Tokenizer.from_file(path)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(expected))

    sequences = (
        assemble_sequences(pieces_df, WINDOW, pad_id=7).orderBy("sequence_id").collect()
    )
    token_bytes = b"".join(piece.ids for piece in pieces)
    padding = (7).to_bytes(4, "little") * (-len(token_bytes) // 4 % WINDOW)
    assert b"".join(sequence.ids for sequence in sequences) == token_bytes + padding


def test_order_matches_deficit_round_robin_across_partitions(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "_CELL_TOKENS", 200)
    weights = {"a": 1 / 8, "b": 9 / 16, "c": 5 / 16}
    docs_df = create_report_frame(
        spark, make_mixed_source_rows(), SOURCE_DOCUMENT_SCHEMA
    ).repartition(5)
    pieces = collect_in_order(pack_mixture(docs_df, path, 1, WINDOW, weights))
    token_sources = [piece.source for piece in pieces for _ in range(piece.length)]

    remaining = Counter(token_sources)
    deficits = Counter()
    expected = []
    while remaining.total():
        for source, weight in weights.items():
            deficits[source] += weight * WINDOW
            emitted = min(int(deficits[source]), remaining[source])
            deficits[source] -= emitted
            remaining[source] -= emitted
            expected += [source] * emitted
    assert token_sources == expected


def test_sequences_match_corpus_mixture_regardless_of_partitioning(spark, path):
    docs_df = create_report_frame(
        spark, make_mixed_source_rows(), SOURCE_DOCUMENT_SCHEMA
    )
    baseline, repartitioned = (
        collect_in_order(
            pack_mixture(
                docs_df.repartition(num_partitions), path, 1, WINDOW, shortest_turn=4
            )
        )
        for num_partitions in (1, 4)
    )
    assert baseline == repartitioned
    token_sources = [piece.source for piece in baseline for _ in range(piece.length)]
    for start in range(0, len(token_sources) - WINDOW, WINDOW):
        mixture = Counter(token_sources[start : start + WINDOW])
        for source, token_count in Counter(token_sources).items():
            assert mixture[source] == pytest.approx(
                WINDOW * token_count / len(token_sources), abs=3
            )


def test_packs_every_row_with_null_or_duplicate_id(spark, path):
    rows = [(1, "same", "a"), (1, "same", "a"), (1, None, "a"), (None, "same", None)]
    pieces = collect_in_order(
        pack_mixture(
            create_report_frame(spark, rows, SOURCE_DOCUMENT_SCHEMA), path, 1, WINDOW
        )
    )
    assert Counter((p.doc_id, p.length) for p in pieces) == {
        (1, 2): 2,
        (1, 1): 1,
        (None, 2): 1,
    }


def test_empty_input_returns_no_pieces(spark, path):
    assert (
        pack_mixture(
            create_report_frame(spark, [], SOURCE_DOCUMENT_SCHEMA), path, 1
        ).collect()
        == []
    )


def test_offsets_are_contiguous_for_any_cell_count(spark):
    df = spark.range(500).select("id", (col("id") % 3).alias("key"))
    baseline, *other_results = (
        with_offsets(df, "at", ["key"], ["id"], col("id") + 1, num_cells)
        .orderBy("key", "at")
        .collect()
        for num_cells in (1, 16, 10**8)
    )
    running_totals = Counter()
    for row in baseline:
        assert row.at == running_totals[row.key]
        running_totals[row.key] += row.id + 1
    assert other_results == [baseline, baseline]
