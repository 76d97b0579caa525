"""Hash words and select the word n-grams (k-mers) used as seeds for passage matching."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# An odd multiplier with evenly mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))


class WordBatch(NamedTuple):
    """Concatenated word hashes (``codes``) and text offsets (``borders``) for a batch of texts."""

    codes: np.ndarray
    borders: np.ndarray


def hash_words(text: bytes) -> list[int]:
    """Split a text on ASCII whitespace, lowercase A-Z, and hash each word to 32 bits."""
    return list(map(xxh32_intdigest, text.lower().split()))


def split_words(texts: pa.Array) -> WordBatch:
    """Apply ``hash_words`` to each binary text and concatenate the results."""
    word_hashes = [np.array(hash_words(text), "<u4") for text in texts.to_pylist()]
    return WordBatch(
        np.concatenate(word_hashes), np.cumsum([0, *map(len, word_hashes)])
    )


def remove_words(text: bytes, remove_mask: np.ndarray) -> bytes:
    """Remove the masked words and their trailing whitespace from a text."""
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE.take(data)
    starts = np.flatnonzero(~is_space & np.append(True, is_space[:-1]))
    keep_mask = np.repeat(
        np.append(True, ~remove_mask), np.diff(starts, prepend=0, append=len(data))
    )
    remaining = data[keep_mask].tobytes()
    return remaining.rstrip() if remove_mask[-1] else remaining


def winnow(
    words: WordBatch, length: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the ``length``-word n-grams with the minimum hash in each sliding ``window``.

    Two texts with ``length + window - 1`` consecutive words in common then share a seed (Schleimer
    et al., 2003). Returns each seed's text index, word offset within that text, and hash.
    """
    ngram_count = len(words.codes) - length + 1
    if ngram_count < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.full(ngram_count, length, np.uint64)
    for offset in range(length):
        hashes += words.codes[offset : offset + ngram_count]
        hashes *= _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER | 1

    # An n-gram that crosses a text boundary is the minimum of all its windows, and is then dropped.
    crossing = (words.borders[:, None] - np.arange(1, length)).ravel()
    hashes[crossing[(crossing >= 0) & (crossing < ngram_count)]] = 0
    window_minima = _sliding_reduce(np.minimum, hashes, window)
    max_window_minima = _sliding_reduce(
        np.maximum, np.pad(window_minima, window - 1), window
    )
    selected = np.flatnonzero((hashes == max_window_minima) & (hashes != 0))
    text_indices = np.searchsorted(words.borders, selected, "right") - 1
    keep_mask = _thin_repeated_hashes(
        selected + text_indices * window, hashes[selected], window
    )
    selected = selected[keep_mask]
    text_indices = text_indices[keep_mask]
    return (
        text_indices,
        selected - words.borders[text_indices],
        hashes[selected].view(np.int64),
    )


def hash_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent hash of each word range from one polynomial prefix sum."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), base))
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-word n-gram. Matches ``hash_ranges`` but is faster for short ones."""
    hashes = word_hashes[length - 1 :].astype(np.uint64)
    for offset in reversed(range(length - 1)):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def extract_ngrams_in_ranges(
    words: WordBatch,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every ``length``-word n-gram in the given ranges, in the same format as ``winnow``."""
    range_starts = words.borders[text_indices] + starts
    range_stops = (
        np.minimum(words.borders[text_indices] + ends, words.borders[text_indices + 1])
        - length
        + 1
    )
    start_counts, stop_counts = (
        np.bincount(bounds[range_starts < range_stops], minlength=len(words.codes))
        for bounds in (range_starts, range_stops)
    )
    selected = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    text_indices = np.searchsorted(words.borders, selected, "right") - 1
    hashes = hash_ranges(words.codes, selected, selected + length)
    return text_indices, selected - words.borders[text_indices], hashes


def _thin_repeated_hashes(
    positions: np.ndarray, hashes: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask keeping one seed per half window where repetitive text yields the same hash."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (np.diff(positions) >= window)
    half_windows = (positions - np.maximum.accumulate(positions * is_run_start)) // max(
        window // 2, 1
    )
    return is_run_start | (np.diff(half_windows, prepend=0) != 0)


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values
