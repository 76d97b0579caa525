"""Filter URLs by rules, falling back to character-level language models where no rule matches.

One Markov model is trained on the URLs that rules allow and one on those they block. Both have
variable order: a character is predicted from the longest sufficiently frequent context,
interpolated with the shorter ones (Witten and Bell, 1991). A URL's score is the mean log-likelihood
ratio per character, which Platt scaling on held-out URLs converts to a probability (Platt, 1999).
The models are n-gram count tables built from all labelled URLs and applied with a join.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from candlewick.functions.names import column
from candlewick.operators.lookup import join_lookup
from candlewick.scratch import stage

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Labelled addresses are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Pads both ends of an address. It cannot occur inside one because fragments are stripped.
_BOUNDARY_MARKER = "#"
_UNSEEN_PROBABILITY = 1 / 256
# Calibration uses a histogram of all held-out scores, rounded to this many decimals.
_SCORE_DECIMALS = 2
_NEWTON_ITERATIONS = 100


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS or not self.host:
            raise ValueError(f"A rule needs a host and one of the verdicts {VERDICTS}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a lower-case host and a path."""
        host_matches = concat(lit("."), host).endswith(
            _ascii_lower(lit("." + self.host))
        )
        return host_matches & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    least_context_count: int = 2,
    block_threshold: float = 0.5,
    url_col: str = "url",
    page_id_col: str = "page_id",
) -> DataFrame:
    """Classify each URL by its longest matching rule, or by the models if no rule matches.

    The models use contexts of up to ``order`` characters that occur at least
    ``least_context_count`` times. They block a URL whose probability exceeds ``block_threshold``.

    Returns one row per input row, including null and duplicate ids: ``page_id``, ``host``,
    ``path``, ``rule`` (null if none matches; ties go to the first listed), ``verdict``,
    ``log_ratio`` and ``block_probability``. A URL that is null or has no ``://`` has an empty host
    and path. URLs are scored without scheme and fragment, never truncated, and deduplicated for
    training. If the address is empty or either class has no training examples, both scores are null
    and the verdict defaults to allow. Other columns are ignored; empty input gives empty output.
    """
    url = coalesce(column(url_col).cast("string"), lit(""))
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    parsed = pages.select(
        column(page_id_col).alias("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    labelled = parsed.select(
        *("page_id", "host", "path"),
        concat("host", "path", "query").alias("address"),
        _match_longest_rule(rules, col("host"), col("path")).alias("rule"),
    )
    labelled = stage(labelled.withColumn("digest", unhex(md5("address"))), "urls")

    held_out = pmod(xxhash64("address"), CALIBRATION_FOLDS) == 0
    addresses = labelled.where(col("address") != "").select(
        "digest", "address", "rule.verdict"
    )
    addresses = stage(
        addresses.distinct().withColumn("held_out", held_out), "addresses"
    )
    scores = stage(score_addresses(addresses, order, least_context_count), "scores")
    slope, intercept = fit_calibration(scores.where("held_out"))

    probability = 1 / (1 + exp(-slope * col("log_ratio") - intercept))
    predicted_verdict = when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return join_lookup(
        labelled, scores.select("digest", "log_ratio"), ["digest"]
    ).select(
        *("page_id", "host", "path"),
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def score_addresses(
    addresses: DataFrame, order: int, least_context_count: int
) -> DataFrame:
    """Replace ``address`` with its ``log_ratio``, which is higher the more it looks blocked.

    Rows also need a key, ``verdict`` and ``held_out``. The models are trained on the rows that have
    a verdict and are not held out.
    """
    padded = concat(lit(_BOUNDARY_MARKER * order), "address", lit(_BOUNDARY_MARKER))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = addresses.select("*", explode(ngram_array).alias("gram")).drop("address")
    counts = ngrams.groupBy("gram").agg(
        *(count_if((col("verdict") == v) & ~col("held_out")).alias(v) for v in VERDICTS)
    )
    ratios = _compute_ngram_log_ratios(
        stage(counts, "grams"), order, least_context_count
    )
    by_address = join_lookup(ngrams, ratios, ["gram"]).groupBy(
        *addresses.drop("address").columns
    )
    return by_address.agg(avg("log_ratio").alias("log_ratio"))


def fit_calibration(scores: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map ``log_ratio`` to the log-odds of a block.

    The classes are weighted equally, because rule coverage says nothing about the class balance of
    unlabelled URLs. Falls back to the identity mapping if a class is missing or the fit fails.
    """
    rounded = F.round("log_ratio", _SCORE_DECIMALS)
    bins = scores.dropna().groupBy(rounded, col("verdict") == BLOCK).count().collect()
    score, blocked, count = np.array(sorted(bins), float).reshape(-1, 3).T
    if len(set(blocked)) < 2:
        return 1.0, 0.0
    class_size = np.where(blocked, count @ blocked, count @ (1 - blocked))
    target = np.where(blocked, class_size + 1, 1) / (class_size + 2)
    weight = count / class_size
    inputs = np.column_stack([score, np.ones_like(score)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = inputs.T * (weight * predicted * (1 - predicted)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (weight * (target - predicted)))[0]
        coefficients += step
        if np.abs(step).max() < 1e-9 and coefficients[0] > 0:
            return float(coefficients[0]), float(coefficients[1])
    return 1.0, 0.0


def _compute_ngram_log_ratios(
    counts: DataFrame, order: int, least_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character.

    Each order interpolates with the next lower order's probability ``p`` as ``own + rest * p``.
    """
    suffixes = array(*(right("gram", lit(size)) for size in range(1, order + 2)))
    by_order = counts.select("*", posexplode(suffixes).alias("order", "ending"))
    totals = by_order.groupBy("order", "ending").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    context = Window.partitionBy(left("ending", "order"))

    def build_terms(verdict: str) -> Column:
        tokens = F.sum(verdict).over(context)
        types = count_if(col(verdict) > 0).over(context)
        is_frequent = (tokens >= least_context_count) & (tokens > 0)
        prob = when(is_frequent, col(verdict) / (tokens + types)).when(
            col("order") > 0, 0.0
        )
        backoff_weight = when(is_frequent, types / (tokens + types)).otherwise(1.0)
        return struct(prob.alias("own"), backoff_weight.alias("rest")).alias(verdict)

    def probability(verdict: str) -> Column:
        def interpolate(acc: Column, step: Column) -> Column:
            return step[verdict]["own"] + step[verdict]["rest"] * acc

        return aggregate("steps", lit(_UNSEEN_PROBABILITY), interpolate)

    steps = totals.select(
        "ending", struct("order", *map(build_terms, VERDICTS)).alias("step")
    )
    ngrams = join_lookup(by_order.select("gram", "ending"), steps, ["ending"]).groupBy(
        "gram"
    )
    ngrams = ngrams.agg(sort_array(collect_list("step")).alias("steps"))
    return ngrams.select(
        "gram", log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        result = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(host, path), result)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_rule)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
