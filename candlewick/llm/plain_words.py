"""Vectorised fast path for encoding plain words with the two common byte-level BPE variants.

A tokenizer call costs far more than the few merges a word needs, and unseen words keep appearing
throughout a corpus. Words that need special handling are not plain and fall back to the tokenizer.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from candlewick.llm.merges import MAX_PIECE_LENGTH, MergeTable

# Normaliser and pre-tokenizer configuration for vocabularies with end-of-word markers.
_WORD_END_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_SUBTLE, _SPACE, _LETTER, _NUMBER, _SIGN = range(5)
_KIND_BY_CATEGORY = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}
_HANGUL_JAMO = range(0x1100, 0x1200)
_BMP_SIZE = 0x10000


class PlainWordEncoder(NamedTuple):
    """A table-driven encoder of plain words for one vocabulary.

    Attributes:
        marks_ends: Whether text is lowercased, whitespace is dropped and digits are split apart.
            Otherwise a piece is a run of one character class, with its leading space.
        kinds: The character class of each code point in the Basic Multilingual Plane.
        lower: The lowercase mapping of each of those code points.
        symbols: The token id of each byte within a piece, then of each byte at the end of a piece.
        merges: The arrays backing the ``MergeTable``.
    """

    marks_ends: bool
    kinds: np.ndarray
    lower: np.ndarray
    symbols: np.ndarray
    merges: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, config: dict) -> PlainWordEncoder | None:
        """Build an encoder from a serialised tokenizer config, or return ``None`` if unsupported."""
        model = config["model"]
        marks_ends = _detect_word_end_marking(config)
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            marks_ends is None
            or model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
        ):
            return None
        suffix = model["end_of_word_suffix"] or ""
        symbols = [
            model["vocab"].get(char + end)
            for end in ("", suffix)
            for char in _build_byte_alphabet()
        ]
        added_tokens = config["added_tokens"]
        if None in symbols or any(
            marks_ends and token["normalized"] for token in added_tokens
        ):
            return None
        kinds, lower = (table.copy() for table in _build_character_tables())
        kinds.put(
            [ord(token["content"][0]) for token in added_tokens], _SUBTLE, mode="clip"
        )
        merges = tuple(MergeTable.of(model["vocab"], model["merges"]))
        return cls(marks_ends, kinds, lower, np.array(symbols, np.int32), merges)

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode UTF-8 words.

        Returns the token ids, their offsets per word, and a mask of the words that were skipped
        and must fall back to the tokenizer.
        """
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_starts = np.searchsorted(byte_offsets, borders)
        kinds = self.kinds.take(code_points, mode="clip")
        needs_fallback = np.diff(borders) > MAX_PIECE_LENGTH
        needs_fallback[
            np.searchsorted(word_starts, np.flatnonzero(kinds == _SUBTLE), "right") - 1
        ] = True

        starts_word = np.zeros(len(code_points), bool)
        starts_word[word_starts[:-1]] = True
        starts_piece = starts_word | np.append(True, kinds[1:] != kinds[:-1])
        keep_mask = np.repeat(~needs_fallback, np.diff(borders))
        if self.marks_ends:
            starts_piece |= kinds == _NUMBER
            keep_mask[byte_offsets[kinds == _SPACE]] = False
            code_points = np.where(
                kinds == _SUBTLE, code_points, self.lower.take(code_points, mode="clip")
            )
            data = np.frombuffer(
                code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        else:
            # Split off the last character of a whitespace run; a space prefixes the next piece.
            run_ends = np.flatnonzero(
                (kinds[:-1] == _SPACE) & starts_piece[1:] & ~starts_word[1:]
            )
            starts_piece[run_ends], starts_piece[run_ends + 1] = True, code_points[
                run_ends
            ] != ord(" ")

        is_boundary = np.zeros(len(data), bool)
        is_boundary[byte_offsets[starts_piece]] = True
        data = data[keep_mask]
        boundaries = np.flatnonzero(np.append(is_boundary[keep_mask], True))
        symbols = self.symbols.take(data)
        piece_ends = boundaries[1:] - 1
        symbols[piece_ends] = self.symbols[256:].take(data[piece_ends])
        ids, piece_offsets = MergeTable(*self.merges).apply(symbols, boundaries)
        return (
            ids,
            piece_offsets[
                np.searchsorted(np.flatnonzero(is_boundary & keep_mask), borders)
            ],
            needs_fallback,
        )


def _detect_word_end_marking(config: dict) -> bool | None:
    """Return whether a tokenizer marks word ends, or ``None`` if it fits neither known variant."""

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        actual = step.get("type"), step.get("add_prefix_space"), step.get("use_regex")
        return actual == ("ByteLevel", False, use_regex)

    normaliser = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not normaliser and is_byte_level(pre_tokenizer, use_regex=True):
        return False
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [{}]
    is_supported = normaliser.get(
        "normalizers"
    ) == _WORD_END_NORMALISERS and split_steps == [_WORD_END_SPLIT]
    return True if is_supported and is_byte_level(last_step, use_regex=False) else None


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and lowercase lookup tables.

    A character needs the tokenizer fallback (``_SUBTLE``) if its category has changed since Unicode
    3.2 (so libraries may disagree), if it can compose with a neighbour or start a contraction, or
    if normalisation changes its length.
    """
    kinds = np.full(_BMP_SIZE, _SUBTLE, np.uint8)
    lower = np.arange(_BMP_SIZE, dtype="<u4")
    for code_point, char in enumerate(map(chr, range(_BMP_SIZE))):
        category = unicodedata.category(char)
        lower_char = char.lower()
        if (
            category[0] in _KIND_BY_CATEGORY
            and code_point not in _HANGUL_JAMO
            and unicodedata.is_normalized("NFC", char)
            and (len(lower_char), len(lower_char.encode())) == (1, len(char.encode()))
            and unicodedata.ucd_3_2_0.category(char) == category
            and unicodedata.ucd_3_2_0.category(lower_char)[0] == category[0]
        ):
            kinds[code_point], lower[code_point] = _KIND_BY_CATEGORY[category[0]], ord(
                lower_char
            )
    kinds[list(b" \t\n\r")], kinds[ord("'")] = _SPACE, _SUBTLE
    return kinds, lower
