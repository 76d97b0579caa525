"""Load a ``tokenizers`` vocabulary file for use in Spark tasks."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlewick.llm.batches import to_binary_array, flatten_binary
from candlewick.llm.plain_words import PlainWordEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Matches a space followed by a byte that cannot start a UTF-8 whitespace character.
WORD_BOUNDARY = re.compile(rb" (?=[^\x00-\x20\xc2\xe1\xe2\xe3])")

# Size of the per-worker token id cache for short words that fall back to the tokenizer.
_WORD_CACHE_SIZE = 100_000
_SHORT_WORD_BYTES = 32

_IS_WORD_START = np.array(
    [bool(WORD_BOUNDARY.match(bytes([32, byte]))) for byte in range(256)]
)
_PROBE_WORDS = (
    "It's",
    " a",
    " Test,",
    " ... ",
    " 12",
    " 345\n",
    " (of)\t",
    " 's",
    " é",
    " end ",
)


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


class Codec:
    """Encodes and decodes batches of texts exactly as the ``tokenizers`` library does.

    No special tokens are added or skipped, and truncation and padding are disabled. The file is
    read on the driver and broadcast, so executors need no local copy. If tokens never span word
    boundaries, each distinct word in a batch is encoded once, and plain words are encoded in bulk.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self._by_word = _splits_at_word_boundaries(tokenizer)
        self._id_count = max(tokenizer.get_vocab().values(), default=0) + 1
        self.id_type = np.dtype("<u2" if self._id_count <= 1 << 16 else "<u4")
        plain_encoder = self._by_word and PlainWordEncoder.of(
            json.loads(tokenizer.to_str())
        )
        # Workers reuse a broadcast value across tasks, so anything they cache in it persists.
        state = {"definition": definition, "plain": tuple(plain_encoder or ())}
        self._shared = spark.sparkContext.broadcast(state)

    def encode_one(self, text: bytes) -> list[int]:
        """Return the token ids of one text. Invalid UTF-8 is decoded as replacement characters."""
        return (
            self._tokenizer()
            .encode(text.decode(errors="replace"), add_special_tokens=False)
            .ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts into concatenated token ids of ``id_type`` and per-text offsets."""
        data, offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            spaces = find_word_boundaries(data)
            is_boundary[spaces[~is_boundary[spaces + 1]]] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary(
            self._encode_words(words.dictionary, words.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(word_offsets, offsets)] // self.id_type.itemsize,
        )

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``borders``, skipping out-of-vocabulary ids."""
        tokenizer = self._tokenizer()
        state = self._shared.value
        if "tokens" not in state:
            state["tokens"] = pa.array(
                map(tokenizer.id_to_token, range(self._id_count))
            )
        tokens = state["tokens"].take(
            pa.array(ids, mask=(ids < 0) | (ids >= self._id_count))
        )
        if tokens.null_count:
            valid_indices = np.flatnonzero(tokens.is_valid())
            ids, tokens, borders = (
                ids[valid_indices],
                tokens.take(valid_indices),
                np.searchsorted(valid_indices, borders),
            )
        if tokenizer.decoder is None:
            return pc.binary_join(pa.ListArray.from_arrays(borders, tokens), " ")
        texts = (
            tokenizer.decode(part.tolist(), False)
            for part in np.split(ids, borders)[1:-1]
        )
        return pa.array(texts, pa.string())

    def _tokenizer(self) -> Tokenizer:
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = _load_tokenizer(state["definition"])
        return state["tokenizer"]

    def _encode_words(self, words: pa.Array, indices: pa.Array) -> pa.Array:
        """Encode distinct ``words`` and return the binary token ids of those at ``indices``."""
        encoder_args = self._shared.value["plain"]
        encoded = words[:0]
        fallback_indices = np.arange(len(words))
        if encoder_args and len(words) and _is_utf8(words):
            ids, offsets, needs_fallback = PlainWordEncoder(*encoder_args).encode(
                *flatten_binary(words)
            )
            encoded = to_binary_array(ids.astype(self.id_type), offsets)
            fallback_indices = np.flatnonzero(needs_fallback)
        fallback_encoded = pa.array(
            map(self._encode_word, words.take(fallback_indices).to_pylist()),
            pa.binary(),
        )
        positions = np.arange(len(words))
        positions[fallback_indices] = len(encoded) + np.arange(len(fallback_encoded))
        return pa.concat_arrays([encoded, fallback_encoded]).take(
            positions.take(indices)
        )

    def _encode_word(self, word: bytes) -> bytes:
        def encode_to_bytes(word: bytes) -> bytes:
            return np.array(self.encode_one(word), self.id_type).tobytes()

        state = self._shared.value
        if "recall" not in state:
            state["recall"] = lru_cache(_WORD_CACHE_SIZE)(encode_to_bytes)
        return (
            state["recall"](word)
            if len(word) <= _SHORT_WORD_BYTES
            else encode_to_bytes(word)
        )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions where ``WORD_BOUNDARY`` matches in a byte array."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[_IS_WORD_START[data[spaces + 1]]]


def _is_utf8(words: pa.Array) -> bool:
    try:
        words.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing a text whole or word by word gives the same pieces."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    per_word_pieces = [piece for word in _PROBE_WORDS for piece in pre_tokenize(word)]
    return pre_tokenize("".join(_PROBE_WORDS)) == per_word_pieces
