"""Build fuzzy-matched passages from anchor chains using word-level edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, islice, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

from candlewick.llm.chaining import Anchor

# An alignment stops after this many edits that are not offset by matching words.
MAX_BREAK_EDITS = 8


class Passage(NamedTuple):
    """A word range in a text, the matching range in the source, and the edit count between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """The fraction of the longer range that needs no edits."""
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Anchor], min_identity: float
) -> Iterator[Passage]:
    """Yield the passages along a chain whose identity is at least ``min_identity``.

    Gaps are aligned end to end, and both ends are extended as far as that identity allows. A
    passage below the threshold is split at the gap with the most edits, so that a poorly matching
    region does not mask a good one.
    """
    gap_edits = [
        _count_gap_edits(words, source, *pair, min_identity) for pair in pairwise(chain)
    ]
    breaks = [i + 1 for i, edits in enumerate(gap_edits) if edits is None]
    pending = list(pairwise([0, *breaks, len(chain)]))
    while pending:
        start, stop = pending.pop()
        head = chain[start]
        tail = chain[stop - 1]
        segment_edits = gap_edits[start : stop - 1]
        left = _extend_alignment(
            words[: head.start][::-1], source[: head.source_start][::-1], min_identity
        )
        right = _extend_alignment(
            words[tail.end :], source[tail.source_end :], min_identity
        )
        passage = Passage(
            head.start - left[0],
            tail.end + right[0],
            head.source_start - left[1],
            tail.source_end + right[1],
            left[2] + sum(segment_edits) + right[2],
        )
        if passage.identity >= min_identity:
            yield passage
        elif segment_edits:
            split = start + segment_edits.index(max(segment_edits)) + 1
            pending += [(start, split), (split, stop)]


def align_around_anchors(
    words: list[int],
    source: list[int],
    anchors: Iterable[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the best passage around each anchor that meets ``min_words`` and ``min_identity``.

    The extensions need not meet ``min_identity`` on their own, but a passage always starts and ends
    with a matching word.
    """
    window, cache = 2 * min_words, {}
    source_window = int(window / min_identity) + MAX_BREAK_EDITS
    for anchor in anchors:
        before = words[max(anchor.start - window, 0) : anchor.start]
        source_before = source[
            max(anchor.source_start - source_window, 0) : anchor.source_start
        ]
        left_ends = _find_matching_ends(
            before[::-1], source_before[::-1], min_identity, cache
        )
        after = words[anchor.end : anchor.end + window]
        source_after = source[anchor.source_end : anchor.source_end + source_window]
        right_ends = _find_matching_ends(after, source_after, min_identity, cache)
        if left_ends[-1][0] + anchor.length + right_ends[-1][0] < min_words:
            continue
        totals = (
            np.array(left_ends)[:, None]
            + np.array(right_ends)
            + [anchor.length, anchor.length, 0]
        )
        lengths, source_lengths, edits = totals.reshape(-1, 3).T
        scores = (1 - min_identity) * np.maximum(lengths, source_lengths) - edits
        scores[lengths < min_words] = -1
        best = int(scores.argmax())
        if scores[best] > -1e-9:
            left = left_ends[best // len(right_ends)]
            right = right_ends[best % len(right_ends)]
            source_span = anchor.source_start - left[1], anchor.source_end + right[1]
            yield Passage(
                anchor.start - left[0],
                anchor.end + right[0],
                *source_span,
                int(edits[best]),
            )


def edit_distance(one: list[int], other: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or ``None`` if it exceeds ``max_edits``."""
    for edits, front in enumerate(islice(_fronts(one, other), max_edits + 1)):
        if front.get(len(other) - len(one)) == len(one):
            return edits
    return None


def _count_gap_edits(
    words: list[int],
    source: list[int],
    left: Anchor,
    right: Anchor,
    min_identity: float,
) -> int | None:
    gap = words[left.end : right.start]
    source_gap = source[left.source_end : right.source_start]
    edit_budget = int((1 - min_identity) * max(len(gap), len(source_gap)))
    return edit_distance(gap, source_gap, MAX_BREAK_EDITS + edit_budget)


def _extend_alignment(
    one: list[int], other: list[int], min_identity: float
) -> tuple[int, int, int]:
    """Return the length in each text and the edit count of the best-scoring prefix alignment."""
    prefix_len = next(compress(count(), map(ne, one, other)), min(len(one), len(other)))
    best = (prefix_len, prefix_len, 0)
    best_score = (1 - min_identity) * prefix_len
    if not _can_resume_alignment(one[prefix_len:], other[prefix_len:], min_identity):
        return best
    for edits, front in enumerate(_fronts(one, other)):
        if not front or edits > best[2] + MAX_BREAK_EDITS:
            return best
        length, diagonal = max(
            (pos + min(diagonal, 0), diagonal) for diagonal, pos in front.items()
        )
        score = (1 - min_identity) * length - edits
        if score > best_score + 1e-9:
            best = (front[diagonal], front[diagonal] + diagonal, edits)
            best_score = score
            if not _can_resume_alignment(
                one[best[0] :], other[best[1] :], min_identity
            ):
                return best


def _find_matching_ends(
    one: list[int], other: list[int], min_identity: float, cache: dict
) -> list[tuple[int, int, int]]:
    """Return the sorted end positions and edit counts of prefix alignments that end on a match.

    ``cache`` stores results that depend only on the first few words, because repetitive text
    produces the same prefixes many times.
    """
    lookahead = int(MAX_BREAK_EDITS / min_identity) + 2
    if set(one[:lookahead]).isdisjoint(other[:lookahead]):
        return [(0, 0, 0)]
    edits_by_end = {(0, 0): 0}
    prefix_len = 2 * MAX_BREAK_EDITS
    cache_key = tuple(one[:prefix_len]), tuple(other[:prefix_len])
    if cache_key in cache:
        return cache[cache_key]
    for edits, front in enumerate(_fronts(one, other)):
        furthest = max(
            [pos + diagonal if diagonal > 0 else pos for diagonal, pos in front.items()]
        )
        if edits > MAX_BREAK_EDITS + (1 - min_identity) * furthest + 1e-9:
            ends = sorted((*end, cost) for end, cost in edits_by_end.items())
            if furthest < prefix_len:
                cache[cache_key] = ends
            return ends
        for diagonal, pos in front.items():
            if (
                pos > 0
                and pos + diagonal > 0
                and one[pos - 1] == other[pos + diagonal - 1]
            ):
                edits_by_end.setdefault((pos, pos + diagonal), edits)


def _can_resume_alignment(
    one: list[int], other: list[int], min_identity: float
) -> bool:
    """Cheaply check for a nearby run of matches, without which further edits cannot be offset."""
    if min_identity == 1:
        return False
    run_length = int(1 / (1 - min_identity))
    lookahead = (MAX_BREAK_EDITS + 1) * run_length
    if b"\1" * run_length not in bytes(
        map(set(other[:lookahead]).__contains__, one[:lookahead])
    ):
        return False

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:lookahead] for offset in range(run_length)))

    return not set(iter_ngrams(one)).isdisjoint(iter_ngrams(other))


def _fronts(one: list[int], other: list[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest position in ``one`` for 0, 1, 2 ... edits (Ukkonen, 1985)."""
    size = len(one)
    other_size = len(other)
    front = {0: -1}
    edits = 0
    while True:
        get_previous = front.get
        front = {}
        min_diagonal = max(-edits, -size)
        below = get_previous(min_diagonal - 1, -2)
        current = get_previous(min_diagonal, -2)
        for diagonal in range(min_diagonal, min(edits, other_size) + 1):
            above = get_previous(diagonal + 1, -2)
            pos = (current if current > above else above) + 1
            if below > pos:
                pos = below
            max_pos = size if size + diagonal < other_size else other_size - diagonal
            while pos < max_pos and one[pos] == other[pos + diagonal]:
                pos += 1
            front[diagonal] = pos if pos < max_pos else max_pos
            below, current = current, above
        yield front
        edits += 1
