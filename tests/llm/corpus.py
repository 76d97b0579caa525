"""Synthetic texts and shared reference implementations for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from candlewick.frames import create_report_frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ["th", "er", "an", "ing", "ou", "st", "wh", "ed", "ly", "sh"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "tz", "ver", "ä", "pf", "ich"],
    "cc": ["ка", "но", "ли", "ст", "ре", "ва", "до", "ми", "зу", "шь"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "ends in space \n ",
    "it's  isn't 'll 12 345 ... !!  \n\n  indented",
    "no\u00a0break \u00a0 \u2003wide\u3000 \x85next\x1c \x00nul",
    "e\u0301 \u0301lone ΟΔΟΣ İstanbul ǅ ß ﬁ \u1100\u1161\u11a8",
    "日本語のテキスト 😀😀 👩‍👩‍👧 𝒳",
    "a<|endoftext|>b <|startoftext|> <|endoftext|> <|ENDOFTEXT|> <|endof",
]


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    """Generate random words in which repeated n-grams are very unlikely."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_random_text(seed: int, count: int = 80, language: str = "aa") -> str:
    """Generate a text of space-separated random words."""
    return " ".join(words(seed, count, language))


def make_texts_df(spark, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return create_report_frame(spark, enumerate(texts), "doc_id long, text string")


def groups_by_brute_force(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the lowest index in each item's connected component by comparing all pairs."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and is_linked(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots
