"""Match documents to earlier ones by shared seeds, at a cost linear in the corpus size.

Each document produces short seeds, which tolerate edits, and long seeds, which avoid false matches
on common phrases. Shuffling by seed matches each occurrence to the seed's first occurrence and, for
a long seed, to the previous one.

Those two documents may contain only fragments of a passage that a third contains in full. A long
seed therefore includes a hash of its *context*, the words of all passages it represents. If an
earlier document has the same context, the match covers all of it. The remaining contexts of a
shared seed are *unresolved*: every n-gram of ``min_words`` words in them becomes a separate seed
and is matched to its first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.llm.batches import flatten_binary, split_batches
from candlewick.llm.passage_settings import PassageSettings
from candlewick.llm.seeds import (
    WordBatch,
    hash_ranges,
    extract_ngrams_in_ranges,
    winnow,
)
from candlewick.operators.lookup import join_lookup
from candlewick.operators.skew import SAMPLE_HITS
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage

_SEED_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "doc": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "context": pa.int64(),
        "context_words": pa.int32(),
    }
)
_NGRAM_SCHEMA = pa.schema({"run": pa.int64(), "doc": pa.int64(), "start": pa.int32()})


def match_texts(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return rows of ``doc``, an earlier ``source`` and a ``match`` (start in each, and length).

    ``texts`` must have an integer ``doc`` and binary word hashes in ``words``, both non-null. Every
    n-gram of ``min_words`` words that appears in an earlier document is covered by a match.
    """
    seeds = texts.mapInArrow(
        partial(_extract_seeds, settings=settings), from_arrow_schema(_SEED_SCHEMA)
    )
    matches = stage(_match_seeds(stage(seeds, "seeds"), settings), "matches")

    is_unresolved = col("source").isNull()
    contexts = flatten(collect_set("match")).alias("contexts")
    unresolved = join_lookup(
        texts,
        matches.where(is_unresolved).groupBy("doc").agg(contexts),
        ["doc"],
        "inner",
    )
    ngrams = unresolved.mapInArrow(
        partial(_extract_ngrams, settings=settings), from_arrow_schema(_NGRAM_SCHEMA)
    )
    return matches.where(~is_unresolved).unionByName(
        _match_ngrams(stage(ngrams, "runs"), settings)
    )


def _match_seeds(seeds: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return seed matches, plus unresolved contexts as matches with a null ``source``.

    Only ``contested`` seeds have unresolved contexts: hot keys, or seeds that occur in multiple
    documents and multiple contexts.
    """
    is_long = col("length") == settings.long_seed_words
    first = col("first")
    previous = col("previous")
    start = col("start")

    def has_same_context(occurrence: Column) -> Column:
        is_equal = (occurrence["doc"] < col("doc")) & (
            occurrence["context"] == col("context")
        )
        return is_equal.eqNullSafe(True)

    def build_context_match(source_start: Column) -> Column:
        starts = (
            greatest(pos + settings.context.start, lit(0))
            for pos in (start, source_start)
        )
        return array(*starts, "context_words")

    def build_row(source: Column, match: Column) -> Column:
        return struct(source.alias("source"), match.alias("match"))

    def match_with(occurrence: Column) -> Column:
        seed_match = array(start, occurrence["start"], "length")
        match = when(
            has_same_context(occurrence), build_context_match(occurrence["start"])
        ).otherwise(seed_match)
        return when(occurrence["doc"] < col("doc"), build_row(occurrence["doc"], match))

    differs_from_first = is_long & ~has_same_context(first)
    is_unresolved = differs_from_first & ~has_same_context(previous) & col("contested")
    match_rows = array(
        match_with(first),
        when(differs_from_first, match_with(previous)),
        when(
            is_unresolved, build_row(lit(None).cast("long"), build_context_match(start))
        ),
    )
    occurrences = _with_prior_occurrences(
        seeds, "seed", struct("doc", "start", "context"), settings.hot_seed_rows
    )
    window = _occurrence_window("seed").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    docs_differ, contexts_differ = (
        F.min(name).over(window) < F.max(name).over(window)
        for name in ("doc", "context")
    )
    occurrences = occurrences.withColumn(
        "contested", col("hot") | (docs_differ & contexts_differ)
    )
    shared = occurrences.where((first["doc"] < col("doc")) | col("contested"))
    return shared.select("doc", inline(match_rows)).where(col("match").isNotNull())


def _match_ngrams(ngrams: DataFrame, settings: PassageSettings) -> DataFrame:
    occurrences = _with_prior_occurrences(
        ngrams, "run", struct("doc", "start"), settings.hot_seed_rows
    )
    duplicates = occurrences.where(col("first.doc") < col("doc"))
    match = array("start", "first.start", lit(settings.min_words)).alias("match")
    return duplicates.select("doc", col("first.doc").alias("source"), match)


def _with_prior_occurrences(
    df: DataFrame, key: str, location: Column, hot_key_rows: int
) -> DataFrame:
    """Add the ``location`` of each key's ``first`` and ``previous`` occurrence, and a ``hot`` flag.

    Sampling identifies the hot keys and an early occurrence of each, its ``origin``. The few
    occurrences up to the origin are left unsalted, so the true first is found among them. Later
    ones are salted: each salt group refers to its own first document, which in turn refers to the
    origin. Sampling therefore only affects which earlier occurrence is chosen. The number of hot
    keys is at most about the square root of the row count, so they are broadcast.
    """
    threshold = max(hot_key_rows, math.isqrt(df.count()))
    sample_hits = min(SAMPLE_HITS, threshold)
    sampled = df.sample(fraction=sample_hits / threshold, seed=0).groupBy(key)
    key_stats = sampled.agg(
        ceil(count("*") / sample_hits).alias("groups"), F.min(location).alias("origin")
    )
    df = df.join(broadcast(key_stats.where(col("groups") > 1)), key, "left")

    is_salted = col("doc") > col("origin.doc")
    salt = when(is_salted, pmod(xxhash64("doc"), col("groups")))
    window = _occurrence_window(key)
    first_in_group = F.first(location).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    occurrences = df.withColumns(
        {"hot": col("origin").isNotNull(), "salt": salt}
    ).withColumns({"leader": first_in_group, "previous": lag(location).over(window)})
    use_origin = is_salted & (col("leader.doc") == col("doc"))
    return occurrences.withColumn(
        "first", when(use_origin, col("origin")).otherwise(col("leader"))
    )


def _occurrence_window(key: str) -> WindowSpec:
    return Window.partitionBy(key, "salt").orderBy("doc", "start")


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "words"):
        words = _unpack_words(batch)
        short_seeds = winnow(words, settings.seed_words, settings.seed_window)
        yield _build_seed_batch(batch["doc"], short_seeds, settings.seed_words)

        long_seeds = winnow(words, settings.long_seed_words, settings.long_seed_window)
        text_indices, starts, _ = long_seeds
        text_starts = words.borders[text_indices]
        text_ends = words.borders[text_indices + 1]
        context_starts = text_starts + np.maximum(starts + settings.context.start, 0)
        context_ends = np.minimum(
            text_starts + starts + settings.context.stop, text_ends
        )
        contexts = (
            hash_ranges(words.codes, context_starts, context_ends),
            context_ends - context_starts,
        )
        yield _build_seed_batch(
            batch["doc"], long_seeds, settings.long_seed_words, contexts
        )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "words"):
        starts, _, lengths = batch["contexts"].flatten().to_numpy().reshape(-1, 3).T
        text_indices = np.repeat(
            np.arange(len(batch)), batch["contexts"].value_lengths().to_numpy() // 3
        )
        words = _unpack_words(batch)
        text_indices, positions, hashes = extract_ngrams_in_ranges(
            words, text_indices, starts, starts + lengths, settings.min_words
        )
        yield pa.record_batch(
            [hashes, batch["doc"].take(text_indices), positions], schema=_NGRAM_SCHEMA
        )


def _unpack_words(batch: pa.RecordBatch) -> WordBatch:
    data, offsets = flatten_binary(batch["words"])
    word_hashes = data.view("<u4")
    return WordBatch(word_hashes, offsets // word_hashes.itemsize)


def _build_seed_batch(
    doc_ids: pa.Array,
    seeds: tuple[np.ndarray, np.ndarray, np.ndarray],
    length: int,
    contexts: tuple[np.ndarray, np.ndarray] | None = None,
) -> pa.RecordBatch:
    text_indices, starts, hashes = seeds
    columns = [hashes, doc_ids.take(text_indices), starts, np.full(len(starts), length)]
    return pa.record_batch(
        [*columns, *(contexts or [pa.nulls(len(starts))] * 2)], schema=_SEED_SCHEMA
    )
