"""Content-defined chunking: boundaries depend on nearby bytes, not on their offset in the text."""

from __future__ import annotations

import numpy as np

WINDOW_BYTES = 16

# A fixed random number for each byte value, as in the Gear hash (Xia et al., 2014).
_GEAR_TABLE = (
    np.random.RandomState(0).randint(1 << WINDOW_BYTES, size=256).astype(np.uint16)
)
_MIN_CHUNK_DIVISOR = 8


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the hash ``h = 2 * h + gear[byte]`` of the last ``WINDOW_BYTES`` at each position."""
    hashes, shift = _GEAR_TABLE.take(data), 1
    while shift < WINDOW_BYTES:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, borders: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries of UTF-8 texts, including the text offsets in ``borders``.

    A boundary follows each window whose hash is at or below a threshold, unless it would split a
    character or is too close to the start of the text or the previous candidate boundary.
    """
    candidates = (
        np.flatnonzero(
            rolling_hashes(data[:-1]) <= (1 << WINDOW_BYTES) // (mean_bytes + 1)
        )
        + 1
    )
    text_starts = borders[np.searchsorted(borders, candidates, "right") - 1]
    is_valid = (candidates - text_starts >= WINDOW_BYTES) & (
        data[candidates] & 0xC0 != 0x80
    )
    candidates = candidates[is_valid]
    text_starts = text_starts[is_valid]
    previous = np.maximum(np.append(0, candidates)[:-1], text_starts)
    return np.union1d(
        candidates[candidates - previous >= mean_bytes // _MIN_CHUNK_DIVISOR], borders
    )
