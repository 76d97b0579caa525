"""Tests that BPE encoding with shared chunks matches the tokenizers library on full texts."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from candlewick.frames import create_report_frame
from candlewick.llm.bpe import decode_documents, encode_documents, stitch_token_ids
from candlewick.llm.chunks import find_chunk_boundaries
from candlewick.llm.plain_words import PlainWordEncoder
from candlewick.llm.tokenizer import Codec, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, make_texts_df

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def make_edge_case_text(seed: int, count: int) -> str:
    """Generate a random mix of edge-case characters, whitespace and special tokens."""
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *[" "] * 40,
        " the",
        "'re",
        "<|endoftext|>",
    ]
    return "".join(random.Random(seed).choices(fragments, k=count))


@pytest.fixture(
    scope="module", params=[*VOCABULARIES, "no word splitting", "prefix space"]
)
def any_tokenizer(request, tmp_path_factory) -> str:
    """Return the path of a published tokenizer or a variant with a different pre-tokenizer."""
    if request.param in VOCABULARIES:
        return vocabulary_path(request.param)
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARIES[1]))
    add_prefix = request.param == "prefix space"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=add_prefix, use_regex=add_prefix
    )
    tokenizer.save(path := str(tmp_path_factory.mktemp("vocabulary") / "variant.json"))
    return path


def test_batch_encode_and_decode_match_reference(spark, any_tokenizer):
    reference = Tokenizer.from_file(any_tokenizer)
    codec = Codec(spark, any_tokenizer)
    texts = EDGE_CASE_TEXTS[1:] + [
        make_edge_case_text(seed, seed % 60) for seed in range(1500)
    ]
    ids, offsets = codec.encode(pa.array(texts).cast(pa.binary()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected
    assert codec.decode(ids, offsets).to_pylist() == [
        reference.decode(x, False) for x in expected
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_bulk_encoding_matches_reference_for_all_plain_characters(
    spark, name, monkeypatch
):
    path = vocabulary_path(name)
    rng = random.Random(0)
    reference = Tokenizer.from_file(path)
    codec = Codec(spark, path)
    plain_chars = map(
        chr, np.flatnonzero(PlainWordEncoder.of(json.loads(reference.to_str())).kinds)
    )
    texts = [f"{char}a{char}1{char}!{char}" for char in plain_chars]
    texts += [
        "".join(rng.choices("aaeetnsT  \n\t.1é«Σ", k=n % 30)) for n in range(5000)
    ]
    monkeypatch.setattr(codec, "encode_one", None)
    ids, offsets = codec.encode(pa.array(texts).cast(pa.binary()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # These bytes are corrupted on purpose for the test.
    codec = Codec(spark, vocabulary_path(VOCABULARIES[1]))
    invalid_utf8 = b"caf\xc3 \xa9 ok"
    ids, _ = codec.encode(pa.array([invalid_utf8]))
    assert ids.tolist() == codec.encode_one("caf\ufffd \ufffd ok".encode())


def test_stitched_ids_match_full_encoding_for_any_split(spark, any_tokenizer):
    codec = Codec(spark, any_tokenizer)
    rng = random.Random(0)
    for seed in range(400):
        text = make_edge_case_text(seed, 120) + make_random_text(seed, 10)
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), seed % 9)), len(text)]
        chunks = [text[start:end].encode() for start, end in pairwise(boundaries)]
        chunk_ids = [np.array(codec.encode_one(chunk), int) for chunk in chunks]
        ends = np.cumsum([len(chunk) for chunk in chunks]).tolist()
        assert stitch_token_ids(
            codec, text.encode(), ends, chunk_ids
        ) == codec.encode_one(text.encode())


def test_chunk_boundaries_are_content_defined_and_utf8_aligned():
    def split_chunks(*texts: bytes) -> list[str]:
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        boundaries = find_chunk_boundaries(np.frombuffer(data, np.uint8), offsets, 128)
        return [data[start:end].decode() for start, end in pairwise(boundaries)]

    text = make_random_text(1, 3000, "cc").encode()
    assert len(split_chunks(text)) > 50
    assert (
        len(set(split_chunks(text)) - set(split_chunks(b"shifted by this " + text)))
        <= 2
    )
    assert split_chunks(b"other", b"", text) == ["other", *split_chunks(text)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_documents_matches_reference_and_reuses_chunks(spark, name):
    path = vocabulary_path(name)
    passage = make_edge_case_text(1, 1500)
    reference = Tokenizer.from_file(path)
    texts = [
        f"{make_random_text(seed, seed)}{passage}{make_random_text(-seed, seed)}"
        for seed in range(25)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        make_random_text(1, 400) * 150,
        "ab" * 20_000,
        " " * 5000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    conflicting_cols = dict.fromkeys(["row", "ids", "shared", "digest"], lit("x"))
    docs_df = create_report_frame(spark, rows, "doc_id long, text string").withColumns(
        conflicting_cols
    )
    encoded_rows = encode_documents(
        docs_df.repartition(3), path, chunk_bytes=64, round_trip=True
    ).collect()

    expected_ids = [
        tuple(reference.encode(text or "", add_special_tokens=False).ids)
        for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, False))
        for row, ids in zip(rows, expected_ids)
    ]
    actual = [(row.doc_id, tuple(row.ids), row.decoded) for row in encoded_rows]
    assert Counter(actual) == Counter(expected)
    reused_bytes = [row.reused_bytes for row in encoded_rows if row.doc_id in range(25)]
    assert min(reused_bytes) > 0.6 * len(passage.encode())


def test_decode_restores_byte_level_text_and_skips_invalid_ids(spark):
    path = vocabulary_path(VOCABULARIES[1])
    text = make_edge_case_text(2, 500)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    rows = enumerate([ids, None, [], [-1, *ids, None, 10**6]])
    decoded_df = decode_documents(
        create_report_frame(spark, rows, "n long, ids array<int>"), path
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        text,
        "",
        "",
        text,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_documents_handles_empty_and_null_input(spark, texts):
    encoded_df = encode_documents(
        make_texts_df(spark, texts), vocabulary_path(VOCABULARIES[0])
    )
    assert [row.ids for row in encoded_df.collect()] == [[] for _ in texts]
