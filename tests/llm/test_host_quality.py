"""Tests for quality metrics (against a Python reference) and host filtering with a fitted prior."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlewick.frames import create_report_frame
from candlewick.llm.host_quality import (
    QUALITY_METRICS,
    fit_prior,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, make_texts_df

HOST_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    covered_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "ab", "#", "😀", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "ab c d a bc d"]
    texts += [make_random_text(1, 300_000), "x " * 100_000]
    rows = (
        make_texts_df(spark, texts)
        .select("doc_id", compute_text_metrics(col("text")))
        .collect()
    )
    assert len(rows) == len(texts)
    for doc_id, metrics in rows:
        assert tuple(metrics) == reference_metrics(texts[doc_id] or "")


def test_drops_low_quality_hosts_unless_sample_is_small(spark, uses_python):
    host_counts = {"farm": (90, 10), "tiny": (2, 1), None: (30, 1)}
    host_counts |= {f"site{i}": (2 + i % 5, 40) for i in range(30)}
    docs = [
        (text, host)
        for host, (bad, good) in host_counts.items()
        for text in ["too short"] * bad
        + [make_random_text(seed) for seed in range(good)]
    ]
    quality_df = evaluate_quality(
        create_report_frame(
            spark, [(n, *row) for n, row in enumerate(docs)], HOST_DOCUMENT_SCHEMA
        )
    )
    kept_counts = Counter(row.source for row in quality_df.where("kept").collect())
    assert kept_counts == {
        host: good for host, (_, good) in host_counts.items() if host != "farm"
    }
    assert not uses_python(quality_df)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 5000)
    rows = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 5000)).tolist()
    )
    prior = fit_prior(create_report_frame(spark, rows, "documents long, failures long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.08)


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcasts):
    rows = [(1, make_random_text(1, 50), "a")] * 2 + [
        (None, make_random_text(2), None),
        (2, None, "b"),
    ]
    rows += [(3, make_random_text(3, 49), "a")]
    extra_cols = {"host": lit(1), "row": lit(2), "a.b": lit(3), "Kept": lit("old")}
    quality_df = evaluate_quality(
        create_report_frame(spark, rows, HOST_DOCUMENT_SCHEMA).withColumns(extra_cols)
    )
    result_cols = [*QUALITY_METRICS, "base_failed", "host_failure_rate", "kept"]
    assert quality_df.columns == [
        "doc_id",
        "text",
        "source",
        "host",
        "row",
        "a.b",
        *result_cols,
    ]
    outcomes = Counter(
        (row.doc_id, row["a.b"], row.kept) for row in quality_df.collect()
    )
    assert outcomes == {
        (1, 3, True): 2,
        (None, 3, True): 1,
        (2, 3, False): 1,
        (3, 3, False): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(create_report_frame(spark, [], HOST_DOCUMENT_SCHEMA)).collect()
        == []
    )
