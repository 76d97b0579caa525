"""Test URL rules and the fallback character n-gram models. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlewick.frames import create_report_frame
from candlewick.llm.queries import URL_RULES
from candlewick.llm.url_filter import (
    UrlRule,
    fit_calibration,
    classify_urls,
    score_addresses,
)
from tests.llm.corpus import words

PAGE_SCHEMA = "page_id long, url string"


def reference_log_likelihood(
    examples: list[str], address: str, order: int, min_count: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for padded in ("#" * order + example + "#" for example in examples):
        for i in range(order, len(padded)):
            for size in range(order + 1):
                counts_by_context[padded[i - size : i]][padded[i]] += 1
    padded, total = "#" * order + address + "#", 0.0
    for i in range(order, len(padded)):
        probability = 1 / 256
        for size in range(order + 1):
            counts = counts_by_context[padded[i - size : i]]
            if counts.total() >= min_count:
                smoothed_count = counts[padded[i]] + len(counts) * probability
                probability = smoothed_count / (counts.total() + len(counts))
        total += math.log(probability)
    return total / (len(address) + 1)


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_path = "/en/" + "x" * 500_000
    cases = [
        (
            "http://A.Example.COM/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://Ü.com:80/😀", "Ü.com:80", "/😀", None, None),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [
        *enumerate(case[0] for case in cases),
        (0, cases[0][0]),
        (None, cases[0][0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "address", "gram"], lit(1)
    )
    classified = classify_urls(
        create_report_frame(spark, rows, PAGE_SCHEMA).withColumns(conflicting_columns),
        URL_RULES,
    ).collect()
    assert Counter(row.page_id for row in classified) == Counter(
        page_id for page_id, _ in rows
    )
    for row in classified:
        _, host, path, rule, verdict = cases[row.page_id or 0]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_scores_match_reference_interpolated_model(spark, no_broadcasts):
    allowed = [f"{word}.org/😀" for word in set(words(1, 30, "aa"))]
    blocked = [f"{word}.biz/\n" for word in set(words(2, 30, "bb"))]
    rows = [(address, "allow", False) for address in allowed]
    rows += [(address, "block", False) for address in blocked]
    rows += [
        ("schung.org/", "allow", True),
        ("q", None, False),
        ("thersch.biz/😀", None, False),
    ]
    addresses = create_report_frame(
        spark, rows, "address string, verdict string, held_out boolean"
    )
    addresses = addresses.withColumn("key", col("address"))
    scored = score_addresses(addresses, order=3, least_context_count=2).collect()
    assert len(scored) == len(rows)
    for row in scored:
        block_log_likelihood = reference_log_likelihood(blocked, row.key, 3, 2)
        allow_log_likelihood = reference_log_likelihood(allowed, row.key, 3, 2)
        assert row.log_ratio == pytest.approx(
            block_log_likelihood - allow_log_likelihood
        )


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    def make_urls(host: str, language: str, seed: int) -> list[str]:
        return [
            f"http://{host}/{'-'.join(words(seed + n, 4, language))}"
            for n in range(150)
        ]

    matched = make_urls("good.test", "aa", 0) + make_urls("bad.test", "bb", 1000)
    unmatched = make_urls("new.test", "aa", 2000) + make_urls("new.test", "bb", 3000)
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    classified = classify_urls(
        create_report_frame(spark, enumerate(matched + unmatched), PAGE_SCHEMA), rules
    )
    verdicts = [
        row.verdict
        for row in classified.where("rule is null").orderBy("page_id").collect()
    ]
    assert np.mean(np.array(verdicts) == np.repeat(["allow", "block"], 150)) > 0.97


def test_calibration_recovers_true_log_odds(spark):
    rng = np.random.default_rng(0)
    rows = [(float(score), "allow") for score in rng.normal(0, 1, 9000)]
    rows += [(float(score), "block") for score in rng.normal(2, 1, 3000)]
    coefficients = fit_calibration(
        create_report_frame(spark, rows, "log_ratio double, verdict string")
    )
    assert coefficients == pytest.approx((2, -2), abs=0.15)


def test_defaults_to_allow_without_blocked_examples(spark):
    pages = create_report_frame(
        spark, [(1, "http://a.com/x"), (2, "http://b.org/y")], PAGE_SCHEMA
    )
    classified = classify_urls(pages, URL_RULES).collect()
    assert [(row.verdict, row.block_probability) for row in classified] == [
        ("allow", None)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(create_report_frame(spark, [], PAGE_SCHEMA), []).collect() == []
    )
