"""Test the built-in corpus queries on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlewick.llm import queries, sql
from candlewick.llm.tokenizer import vocabulary_path
from tests.llm.test_simhash import reference_fingerprint


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.document_quality, sql.DOCUMENT_QUALITY, "documents"),
        (
            queries.near_duplicate_embeddings,
            sql.NEAR_DUPLICATE_EMBEDDINGS,
            "embeddings",
        ),
    ],
    ids=["quality", "embeddings"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, table):
    folder = str(data_root / "sf0.01")
    connection = duckdb.connect()
    connection.register(table, pq.read_table(f"{folder}/{table}.parquet"))
    expected = connection.sql(statement)
    result = query(spark, folder)
    assert result.columns == expected.columns
    rows = sorted(map(tuple, result.collect()))
    assert rows == [pytest.approx(row) for row in sorted(expected.fetchall())]


def test_encoding_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.ENCODING_VOCABULARY))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert (
        sorted(row[:4] for row in queries.encoded_documents(spark, folder).collect())
        == expected
    )


def test_packing_checksums_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_documents(spark, folder).collect()
    for chunk in chunks:
        chunk_tokens = np.array(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk_tokens.tobytes())
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))


def test_sixteen_shards_are_balanced_and_colocate_duplicates(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 16
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_fingerprints_are_hex_encoded(spark, folder, texts):
    actual = dict(
        queries.near_duplicate_documents(spark, folder)[
            "doc_id", "fingerprint"
        ].collect()
    )
    assert actual == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_removes_all_50_grams_seen_in_earlier_documents(spark, folder, texts):
    rows = {
        row.doc_id: row
        for row in queries.documents_without_repeats(spark, folder).collect()
    }
    seen = set()
    for doc_id, text in texts.items():
        words, row = text.encode().lower().split(), rows[doc_id]
        ngrams = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        repeated = {
            i + j for i, ngram in enumerate(ngrams) if ngram in seen for j in range(50)
        }
        assert repeated <= {
            i for match in row.passages for i in range(match.start, match.end)
        }
        assert row.passages or (row.text or "") == text
        seen.update(ngrams)
