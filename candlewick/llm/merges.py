"""Vectorised byte-pair encoding (BPE) merges over batches of short pieces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from candlewick.llm.batches import expand_ranges

_POSITION_BITS = 6
MAX_PIECE_LENGTH = 1 << _POSITION_BITS

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, odd and with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable(NamedTuple):
    """A linear-probing hash table from token id pairs to ranks, plus each rank's pair and result.

    The rank one past the last is a sentinel that means "no merge" and marks empty slots.
    """

    slots: np.ndarray
    pairs: np.ndarray
    results: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> MergeTable:
        """Build the table from a vocabulary and its merges, listed in rank order."""
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        slots = np.full(4 << len(pairs).bit_length(), len(pairs), np.int32)
        table = cls(slots, np.array([*pairs, 0], np.uint64), results)
        initial_slots = table._home(table.pairs).tolist()
        for rank in {pair: rank for rank, pair in enumerate(pairs)}.values():
            slot = initial_slots[rank]
            while slots[slot] != len(pairs):
                slot = (slot + 1) % len(slots)
            slots[slot] = rank
        return table

    def apply(
        self, symbols: np.ndarray, borders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece's lowest-ranked pair, leftmost on ties, until no merge applies.

        Pieces of equal length form the columns of a matrix. Each merge shortens a piece by one,
        moving it to the next matrix. Returns the token ids and the new piece offsets.
        """
        sizes = np.diff(borders)
        output = symbols.copy()
        no_merge = len(self.results)
        final_sizes = sizes.copy()
        max_size = sizes.max(initial=1)
        pieces, ids = np.empty(0, np.int64), np.empty((max_size, 0), np.int32)
        ranks = ids[1:]
        for size in range(max_size, 0, -1):
            positions = np.arange(size, dtype=np.int32)[:, None]
            new_pieces = np.flatnonzero(sizes == size)
            new_ids = symbols.take(borders[new_pieces] + positions)
            pieces, ids = np.append(pieces, new_pieces), np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, self._ranks(new_ids[:-1], new_ids[1:])])

            best = (ranks << _POSITION_BITS | positions[:-1]).min(
                axis=0, initial=no_merge << _POSITION_BITS
            )
            rank, merge_pos = best >> _POSITION_BITS, best & (MAX_PIECE_LENGTH - 1)
            finished, active = np.flatnonzero(rank == no_merge), np.flatnonzero(
                rank != no_merge
            )
            output[borders[pieces[finished]] + positions] = ids.take(finished, axis=1)
            final_sizes[pieces[finished]] = size

            pieces, merge_pos = pieces[active], merge_pos[active]
            ids, ranks = (
                _drop_positions(matrix.take(active, axis=1), merge_pos)
                for matrix in (ids, ranks)
            )
            merged_idx = merge_pos * np.int64(len(active)) + np.arange(len(active))
            ids.put(merged_idx, self.results.take(rank[active]))
            for left in (
                merged_idx[merge_pos > 0] - len(active),
                merged_idx[merge_pos < size - 2],
            ):
                ranks.put(
                    left, self._ranks(ids.take(left), ids.take(left + len(active)))
                )
        return output[expand_ranges(borders[:-1], final_sizes)[1]], np.append(
            0, np.cumsum(final_sizes)
        )

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * _HASH_MULTIPLIER >> 65 - len(self.slots).bit_length()).view(
            np.int64
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64).ravel()
        slots = self._home(keys)
        no_merge = len(self.results)
        ranks = self.slots.take(slots)
        collisions = np.flatnonzero(
            (self.pairs.take(ranks) != keys) & (ranks != no_merge)
        )
        while len(collisions):
            slots[collisions] += 1
            probed = ranks[collisions] = self.slots.take(slots[collisions], mode="wrap")
            collisions = collisions[
                (self.pairs.take(probed) != keys[collisions]) & (probed != no_merge)
            ]
        return ranks.reshape(left.shape)


def _drop_positions(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Remove the element at the given position from each column."""
    is_before = np.arange(len(matrix) - 1, dtype=np.int32)[:, None] < positions
    return matrix[1:] + (matrix[:-1] - matrix[1:]) * is_before
