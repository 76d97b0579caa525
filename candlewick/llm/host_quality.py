"""Document-level quality rules and host-level quality filtering.

A document can pass every rule and still come from a mostly low-quality host. Failures are therefore
aggregated by host, and each rate is shrunk towards a beta prior fitted to all hosts, so that a small
host is not rejected over a couple of bad pages. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from candlewick.functions.names import column
from candlewick.operators.lookup import join_lookup
from candlewick.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW_WORDS = 3
_POSITION_BITS = 31
# Minimum effective sample size of the prior, in documents, regardless of variance between hosts.
_MIN_PRIOR_STRENGTH = 2.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the first five count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_lines_per_word: float = 0.05
    mean_word_chars: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute metrics and mark each document kept unless it fails a base rule or its host is rejected.

    Returns one row per input row: the columns in ``carry`` (by default all), the ``QUALITY_METRICS``,
    ``base_failed``, ``host_failure_rate`` (smoothed) and ``kept``. These replace input columns of
    the same name. Texts are never truncated; a null or empty text has no words and fails. A document
    with a null host has a null rate and is subject only to the base rules. Duplicate rows are counted
    separately. A host exactly at the threshold is accepted. Empty input gives empty output.
    """
    passthrough = struct(*map(column, docs.columns if carry is None else carry))
    metrics_df = stage(
        docs.select(
            passthrough.alias("row"),
            column(host).cast("string").alias("host"),
            compute_text_metrics(column(text)).alias("measures"),
        ),
        "measures",
    )
    metrics = col("measures")
    base_failed = _fails_base_rule(metrics, rules)
    failed = (base_failed | _fails_host_rule(metrics, rules)).alias("failed")
    rates_df = estimate_host_failure_rates(metrics_df.select("host", failed)).select(
        "host", "failure_rate"
    )
    host_rejected = coalesce(
        col("failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    result_cols = {name: metrics[name] for name in QUALITY_METRICS} | {
        "base_failed": base_failed,
        "host_failure_rate": col("failure_rate"),
        "kept": ~base_failed & ~host_rejected,
    }
    passthrough_names = [
        name
        for name in metrics_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return join_lookup(metrics_df, rates_df, ["host"]).select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(expr.alias(name) for name, expr in result_cols.items()),
    )


def estimate_host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``failed`` flags by ``host`` into counts and a smoothed ``failure_rate``."""
    with_host_df = outcomes.where(col("host").isNotNull())
    counts = [count("*").alias("documents"), count_if("failed").alias("failures")]
    host_counts_df = stage(with_host_df.groupBy("host").agg(*counts), "hosts")
    rate = fit_prior(host_counts_df).shrink(col("failures"), col("documents"))
    return host_counts_df.withColumn("failure_rate", rate)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. Sampling variance is
    subtracted. The prior strength is capped at the mean document count per host; otherwise
    shrinkage would hide a few very bad hosts among many similar ones.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_factor, mean_docs = host_counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents")), avg("documents")
    ).first()
    if mean is None or mean in (0, 1) or sampling_factor == 1:
        return BetaPrior(mean or 0.0, _MIN_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    strength = min(1 / correlation - 1, mean_docs) if correlation > 0 else mean_docs
    return BetaPrior(mean, max(strength, _MIN_PRIOR_STRENGTH))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of a text's ``QUALITY_METRICS``, computed independently for each row.

    The metrics count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words in trigrams that occur more than once.
    """
    text = coalesce(text.cast("string"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            _evaluate_once(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return _evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash for speed and verifying matches by text."""
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(entry: Column) -> Column:
        return sequence(entry["start"], entry["start"] + _WINDOW_WORDS - 1)

    hashes = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS), pack_hash_and_position
    )
    candidates = _keep_duplicates(
        hashes, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    duplicates = _keep_duplicates(
        transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    covered_positions = array_distinct(
        flatten(transform(duplicates, get_word_positions))
    )
    return when(size(words) > _WINDOW_WORDS, size(covered_positions)).otherwise(0)


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (key(entry) == key(previous_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(sort_array(entries), filter_sorted)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In an array function, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def _fails_base_rule(metrics: Column, rules: QualityRules) -> Column:
    num_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )
    return (num_words < rules.min_words) | is_repetitive


def _fails_host_rule(metrics: Column, rules: QualityRules) -> Column:
    num_words, (min_mean_chars, max_mean_chars) = (
        metrics["n_words"],
        rules.mean_word_chars,
    )
    return (
        (metrics["n_symbols"] > rules.max_symbols_per_word * num_words)
        | (metrics["n_dup_lines"] > rules.max_dup_lines_per_word * num_words)
        | ~metrics["word_chars"].between(
            min_mean_chars * num_words, max_mean_chars * num_words
        )
    )
