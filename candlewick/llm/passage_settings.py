"""Settings shared by all stages of passage deduplication."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from candlewick.llm.chaining import Anchor


@dataclass(frozen=True)
class PassageSettings:
    """Match thresholds and seed density for detecting duplicate passages.

    Any exact match of ``min_words`` words shares a long seed, and any of
    ``seed_words + seed_window - 1`` words shares a short one. These sparse seeds are only a fast
    path for easy cases. The remaining words are seeded with every n-gram of ``dense_seed_words``
    words, some of which survive in any passage. A hot seed, with more than ``hot_seed_rows``
    occurrences, is matched in groups of about that size.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 16
    hot_seed_rows: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 2 <= self.seed_words < self.long_seed_words
            or not 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "Seeds take from 2 words to half a passage, and identity is a share"
            )

    @property
    def long_seed_words(self) -> int:
        """The long seed length in words, chosen so that selected seeds cover a text without gaps."""
        return self.min_words // 2 + 1

    @property
    def long_seed_window(self) -> int:
        """The number of candidate long seeds in a minimum-length passage."""
        return self.min_words - self.long_seed_words + 1

    @property
    def context(self) -> range:
        """Word offsets from a long seed's start covering all minimum-length passages that select it.

        The range extends half a window further, as a seed also represents its repeats in periodic
        text.
        """
        return range(
            1 - self.long_seed_window, self.min_words + self.long_seed_window // 2
        )

    @property
    def longest_gap(self) -> int:
        """The maximum words to extend a fuzzy match without a seed, within or beyond a chain."""
        return 4 * (self.min_words + self.seed_window)

    @cached_property
    def intact_words(self) -> int:
        """The unedited run length guaranteed in every passage, however its edits are distributed."""
        sizes = range(self.min_words, 2 * self.min_words + 1)
        return min(
            size // (int(size * (1 - self.min_identity) + 1e-9) + 1) for size in sizes
        )

    @property
    def dense_seed_words(self) -> int:
        """The dense seed length in words.

        More n-grams of this length survive edits than a short common line could account for.
        """
        return max(self.intact_words - 1, 1)

    @property
    def loose_end(self) -> int:
        """The maximum words a minimum-length passage spans in its source, and thus past its seeds."""
        return math.ceil(self.min_words / self.min_identity)

    def spared_runs(
        self, length: int, num_words: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the minimum number of unedited ``length``-grams in a ``num_words``-word passage."""
        return num_words * (1 - length * (1 - self.min_identity)) - (length - 1)

    def margin(self, end_anchor: Anchor) -> int:
        """Return the number of words to search beyond a chain's end.

        A long anchor needs a smaller margin because few seeds near it are lost to edits.
        """
        is_long = end_anchor.length >= self.long_seed_words
        return self.min_words + self.seed_window if is_long else self.longest_gap
