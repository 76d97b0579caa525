"""Collinear chaining of seed matches between two texts (Abouelhoda and Ohlebusch, 2005)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable
from typing import NamedTuple

# Penalty for each word that a chain skips in either text. A matched word scores 1.
GAP_COST = 0.04


class Anchor(NamedTuple):
    """A run of words that a text and its source have in common."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end position in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end position in the source."""
        return self.source_start + self.length


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the value at the zero-based ``index`` if ``entry`` is greater."""
        index += 1
        while index < len(self._tree) and entry > self._tree[index]:
            self._tree[index] = entry
            index += index & -index

    def greatest(self, prefix_len: int) -> tuple[float, int]:
        """Return the maximum entry in the first ``prefix_len`` positions."""
        best = self._tree[0]
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def merge_matches(matches: Iterable[tuple[int, int, int]]) -> list[Anchor]:
    """Merge adjacent or overlapping matches on the same diagonal. The result is in text order."""
    merged = []
    for diagonal, start, length in sorted(
        (source_pos - pos, pos, size) for pos, source_pos, size in matches
    ):
        if merged and merged[-1][0] == diagonal and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], start + length)
        else:
            merged.append([diagonal, start, start + length])
    return sorted(
        Anchor(start, start + diagonal, end - start) for diagonal, start, end in merged
    )


def find_common_runs(words: list[int], source: list[int], length: int) -> list[Anchor]:
    """Return all maximal exact matches of at least ``length`` words, in text order."""
    ngrams = list(zip(*(words[offset:] for offset in range(length))))
    source_index = {ngram: {} for ngram in ngrams}
    anchors = []
    for source_pos, ngram in enumerate(
        zip(*(source[offset:] for offset in range(length)))
    ):
        if ngram in source_index:
            source_index[ngram].setdefault(
                source[source_pos - 1] if source_pos else None, []
            ).append(source_pos)
    for pos, ngram in enumerate(ngrams):
        for previous_word, source_starts in source_index[ngram].items():
            for source_pos in (
                () if pos and previous_word == words[pos - 1] else source_starts
            ):
                size = length
                max_size = min(len(words) - pos, len(source) - source_pos)
                while (
                    size < max_size and words[pos + size] == source[source_pos + size]
                ):
                    size += 1
                anchors.append(Anchor(pos, source_pos, size))
    return sorted(anchors)


def score_chains(anchors: list[Anchor]) -> tuple[list[float], list[int | None]]:
    """Return the score of the best chain ending at each anchor, and each anchor's predecessor.

    Anchors must be in text order. The gap cost separates into one term per anchor, so a sweep over
    the text can index finished anchors by source end and find the best predecessor with a prefix
    maximum query.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    finished = MaxFenwickTree(len(source_ends))
    active = []
    scores, predecessors = [], []
    for index, anchor in enumerate(anchors):
        while active and active[0][0] <= anchor.start:
            end, source_end, predecessor = heapq.heappop(active)
            adjusted_score = scores[predecessor] + GAP_COST * (end + source_end)
            finished.offer(
                bisect_left(source_ends, source_end), (adjusted_score, predecessor)
            )
        adjusted_score, predecessor = finished.greatest(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)
        heapq.heappush(active, (anchor.end, anchor.source_end, index))
    return scores, predecessors


def select_best_chains(anchors: list[Anchor], max_gap: int) -> list[list[Anchor]]:
    """Select chains by descending score, splitting them at gaps longer than ``max_gap`` words.

    An anchor is skipped if an anchor from a higher-scoring chain already covers its text range.
    """
    if len(anchors) == 1:
        return [anchors]
    scores, predecessors = score_chains(anchors)
    chains, covered_ranges = [], []
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        successor = None
        while index is not None and not _is_covered(
            anchor := anchors[index], covered_ranges
        ):
            gaps = successor and (
                successor.start - anchor.end,
                successor.source_start - anchor.source_end,
            )
            if not gaps or max(gaps) > max_gap:
                chains.append([])
            chains[-1].append(anchor)
            insort(covered_ranges, (anchor.start, anchor.end))
            successor, index = anchor, predecessors[index]
    return [chain[::-1] for chain in chains]


def _is_covered(anchor: Anchor, covered_ranges: list[tuple[int, int]]) -> bool:
    index = bisect_right(covered_ranges, (anchor.start, math.inf))
    return index > 0 and covered_ranges[index - 1][1] >= anchor.end
