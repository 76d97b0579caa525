"""Test seeding, chaining and alignment against reference implementations and synthetic repeats."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlewick.frames import create_report_frame
from candlewick.llm.alignment import align_chain, edit_distance
from candlewick.llm.chaining import (
    GAP_COST,
    Anchor,
    select_best_chains,
    score_chains,
    merge_matches,
)
from candlewick.llm.passages import PassageSettings, remove_repeated_passages
from candlewick.llm.seeds import split_words, winnow
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, make_texts_df, words

SYMBOLS = st.lists(st.integers(0, 2), max_size=12)
POSITIONS = st.integers(0, 200)
MATCHES = st.lists(st.tuples(POSITIONS, POSITIONS, st.integers(1, 20)), min_size=1)


def reference_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_item != right_item),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_periodic_edits(passage: list, interval: int) -> list:
    """Edit one word in every ``interval``, cycling through substitution, insertion and deletion."""
    edits = [lambda word: ["changed"], lambda word: [word, "added"], lambda word: []]
    return [
        result
        for i, word in enumerate(passage, 1)
        for result in ([word] if i % interval else edits[i // interval % 3](word))
    ]


def collect_cleaned_docs(spark, texts, **options) -> list:
    result = remove_repeated_passages(
        make_texts_df(spark, texts), PassageSettings(**options)
    )
    return sorted(result.collect())


def remove_seen_ngrams(
    docs: list[list[str]], length: int = 50
) -> list[tuple[str, int]]:
    """Remove n-grams seen in earlier documents and return each text with its removed word count."""
    seen, results = set(), []
    for doc in docs:
        ngrams = [tuple(doc[i : i + length]) for i in range(len(doc) - length + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(length)
        }
        results.append(
            (" ".join(w for i, w in enumerate(doc) if i not in removed), len(removed))
        )
        seen.update(ngrams)
    return results


@given(SYMBOLS, SYMBOLS, st.integers(0, 12))
@settings(deadline=None, database=None, max_examples=300)
def test_edit_distance_matches_reference(left, right, limit):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@given(MATCHES)
@settings(deadline=None, database=None)
def test_chain_scores_match_brute_force(matches):
    anchors, expected = merge_matches(matches), []
    for anchor in anchors:
        gaps = [
            (anchor.start - a.end, anchor.source_start - a.source_end) for a in anchors
        ]
        gains = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(anchor.length + max([0, *gains]))
    assert score_chains(anchors)[0] == pytest.approx(expected)
    selected = [anchor for chain in select_best_chains(anchors, 50) for anchor in chain]
    covered = {i for anchor in selected for i in range(anchor.start, anchor.end)}
    assert covered == {
        i for start, _, length in matches for i in range(start, start + length)
    }


def test_texts_with_long_common_ngram_always_share_a_seed():
    for seed in range(100):
        ngram = make_random_text(seed, 20)
        texts = [
            "",
            f"{make_random_text(1000 + seed, seed % 7)} {ngram}",
            "few words",
            f"{ngram.upper()}\nmore",
        ]
        doc_indices, _, hashes = winnow(
            split_words(pa.array(texts).cast(pa.binary())), 5, 16
        )
        assert set(doc_indices) == {1, 3} and set(hashes[doc_indices == 1]) & set(
            hashes[doc_indices == 3]
        )


@pytest.mark.parametrize("period", [1, 3, 7, 15])
def test_periodic_text_has_sparse_seeds_covering_every_window(period):
    text = " ".join(words(period, period) * (1050 // period))
    _, starts, _ = winnow(split_words(pa.array([text.encode()])), 5, 16)
    assert len(starts) < 150 and max(starts[1:] - starts[:-1]) <= 16


def test_alignment_reports_exact_edit_distance():
    source = list(range(200))
    copy = [-1] * 30 + apply_periodic_edits(source[20:180], 9) + [-2] * 30
    chain = [Anchor(copy.index(start), start, 5) for start in (57, 120)]
    (alignment,) = align_chain(copy, source, chain, 0.8)
    assert alignment[:4] == (30, len(copy) - 30, 20, 180)
    assert alignment.edits == reference_edit_distance(copy[30:-30], source[20:180])


def test_exact_repeat_removal_matches_ngram_reference(spark):
    rng = random.Random(0)
    passages = [
        [f"p{size}w{i}" for i in range(size)] for size in (30, 49, 50, 51, 90, 400)
    ]
    docs = []
    for doc_id in range(80):
        doc = []
        for section, passage in enumerate(rng.choices(passages, k=doc_id % 4)):
            filler = [
                f"d{doc_id}s{section}w{i}" for i in range(rng.choice([25, 70, 300]))
            ]
            doc += filler + passage
        docs.append(doc + [f"d{doc_id}w{i}" for i in range(doc_id % 3 * 20)])
    rows = collect_cleaned_docs(spark, [" ".join(doc) for doc in docs])
    assert [(row.text, row.removed_words) for row in rows] == remove_seen_ngrams(docs)


def test_finds_exact_repeat_despite_earlier_partial_matches(spark):
    passages = [[f"p{passage_id}w{i}" for i in range(50)] for passage_id in range(5)]
    docs = [
        part
        for passage in passages
        for part in [passage[:-1], passage[1:], passage] * 2
    ]
    rows = collect_cleaned_docs(spark, [" ".join(doc) for doc in docs])
    assert [row.removed_words for row in rows] == [0, 0, 0, 0, 0, 50] * 5
    assert [match.source_id for row in rows for match in row.passages] == [
        2,
        8,
        14,
        20,
        26,
    ]


@pytest.mark.parametrize("holders", [1, 30])
def test_finds_edited_copy_despite_earlier_partial_matches(spark, holders):
    # The passage and its corrupted copy are synthetic test data.
    passage = [f"w{i}" for i in range(60)]
    copy = ["changed" if i % 15 == 7 else word for i, word in enumerate(passage)]
    parts = [
        [f"d{n}", *part]
        for n in range(holders)
        for part in (passage[:40], passage[20:])
    ]
    rows = collect_cleaned_docs(
        spark, [" ".join(doc) for doc in [*parts, passage, *parts, copy]]
    )
    assert [row.removed_words for row in rows] == [0] * (len(rows) - 1) + [60]
    assert [match.source_id for match in rows[-1].passages] == [len(parts)]


@pytest.mark.parametrize(
    ("min_words", "hot_seed_rows"), [(50, 10_000), (50, 5), (13, 5)]
)
def test_finds_all_exact_repeats_in_fragments_of_periodic_text(
    spark, min_words, hot_seed_rows
):
    rng = random.Random(min_words)
    periodic_texts = [
        [f"p{period}w{i % period}" for i in range(150)] for period in (1, 2, 7, 31, 150)
    ]

    def sample_fragment() -> list[str]:
        start = rng.randrange(40)
        return rng.choice(periodic_texts)[start : start + rng.randrange(2 * min_words)]

    docs = [
        [word for _ in range(doc_id % 5) for word in sample_fragment()]
        for doc_id in range(150)
    ]
    options = {
        "min_words": min_words,
        "min_identity": 1,
        "hot_seed_rows": hot_seed_rows,
    }
    rows = collect_cleaned_docs(spark, [" ".join(doc) for doc in docs], **options)
    assert [(row.text, row.removed_words) for row in rows] == remove_seen_ngrams(
        docs, min_words
    )


def test_removes_near_duplicates_and_keeps_low_similarity_passages(spark):
    def wrap_with_filler(seed: int, middle: str) -> str:
        return f"{make_random_text(seed, 42, 'bb')}\n{middle}{make_random_text(seed, 40, 'cc')}"

    passage = words(1, 206)
    copies = [
        passage,
        apply_periodic_edits(passage, 11),
        apply_periodic_edits(passage, 3),
        passage[103:] + passage[:103],
    ]
    rows = collect_cleaned_docs(
        spark,
        [wrap_with_filler(n, " ".join(copy) + "\n") for n, copy in enumerate(copies)],
    )
    assert [row.removed_words for row in rows] == [0, len(copies[1]), 0, 206]
    (fuzzy_match,) = rows[1].passages
    assert (
        fuzzy_match.source_id,
        fuzzy_match.source_start,
        fuzzy_match.source_end,
    ) == (0, 42, 248)
    assert fuzzy_match.identity == pytest.approx(10 / 11, abs=0.01)
    assert rows[1].text == wrap_with_filler(1, "")


def test_removes_short_passages_up_to_edit_limit(spark):
    # The passages and their corrupted copies are synthetic test data.
    rng, texts, expected = random.Random(0), [], []
    cases = [(60, range(3, 60, 6)), (50, range(2, 50, 5)), (50, range(10, 50, 4))]
    cases += [(50, range(20, 30)), (50, range(4, 48, 4))]
    cases += [
        (50, rng.sample(range(1, 49), num_edits)) for num_edits in (3, 7, 10, 11) * 10
    ]
    for case_id, (size, edit_positions) in enumerate(cases):
        passage = [f"p{case_id}w{i}" for i in range(size)]
        copy = [
            f"{word}x" if i in edit_positions else word
            for i, word in enumerate(passage)
        ]
        for language, middle in (("bb", passage), ("cc", copy)):
            filler = words(case_id, 60, language)
            texts.append(" ".join(filler[:30] + middle + filler[30:]))
        expected += [False, len(edit_positions) <= size // 5]
    rows = collect_cleaned_docs(spark, texts)
    assert [row.removed_words >= 50 for row in rows] == expected
    for row in rows:
        for match in row.passages:
            copy = texts[row.doc_id].split()[match.start : match.end]
            source = texts[match.source_id].split()[
                match.source_start : match.source_end
            ]
            assert 5 * reference_edit_distance(copy, source) <= max(
                len(copy), len(source)
            )


def test_keeps_one_copy_of_hot_passage_when_first_occurrence_is_truncated(
    spark, no_broadcasts
):
    passage = words(1, 54)
    texts = [" ".join(passage[3:-3])] + [
        f"a{n} {' '.join(passage)} z{n}" for n in range(1, 400)
    ]
    rows = collect_cleaned_docs(spark, texts, hot_seed_rows=20)
    assert [row.text for row in rows] == texts[:2] + [
        f"a{n} z{n}" for n in range(2, 400)
    ]


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    periodic_text = "la " * 3000
    doubled_text = f"{make_random_text(2)} {make_random_text(2)}"
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, long_text),
        (30, long_text),
        (None, long_text),
        (31, periodic_text),
    ]
    unchanged += [(32, doubled_text), (40, make_random_text(3))]
    duplicates = [
        (40, long_text),
        (41, long_text.upper()),
        (41, long_text.upper()),
        (42, periodic_text),
    ]
    extra_columns = {
        "doc": lit(1),
        "others": lit(2),
        "a.b": lit(3),
        "passages": lit("old"),
    }
    docs = create_report_frame(
        spark, unchanged + duplicates, "doc_id long, text string"
    ).withColumns(extra_columns)
    result = remove_repeated_passages(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "doc",
        "others",
        "a.b",
        "removed_words",
        "passages",
    ]
    actual = [(row.doc_id, row.text) for row in result.collect()]
    assert sorted(actual, key=repr) == sorted(
        unchanged + [(n, "") for n, _ in duplicates], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_cleaned_docs(spark, []) == []
