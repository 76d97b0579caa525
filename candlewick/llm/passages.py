"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Match documents to earlier ones on shared seeds (``seed_matches``).
2. Chain the matches of each document pair.
3. Fetch the source words around each chain, align them, and remove the passages that qualify.
4. Steps 1-3 check only a few candidate sources per seed, which cheaply resolves exact duplicates
   and most near duplicates. Search the remaining words against all candidates (``fuzzy_passages``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.functions.names import column
from candlewick.llm.alignment import Passage, align_chain
from candlewick.llm.batches import (
    to_binary_array,
    split_batches,
    limit_arrow_batch_bytes,
    utf8_bytes,
)
from candlewick.llm.chaining import Anchor, select_best_chains, merge_matches
from candlewick.llm.fuzzy_passages import PASSAGE_TYPE, find_remaining_passages
from candlewick.llm.passage_settings import PassageSettings
from candlewick.llm.seed_matches import match_texts
from candlewick.llm.seeds import split_words, remove_words
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import new_folder, scratch_scope, stage, stage_parts

_CODE_BYTES = 4
_CHAIN_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "source": pa.int64(),
        "first": pa.int32(),
        "count": pa.int32(),
        "anchors": pa.binary(),
    }
)
_ALIGNED_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int64(), "passages": pa.list_(PASSAGE_TYPE)}
)
_REMOVAL_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "removed_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove passages from each text that also appear in a document with a lower integer id.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. Returns all input rows
    and columns, with ``text`` deduplicated and ``removed_words`` and ``passages`` added, replacing
    any columns of those names. Each passage records its word range in the original text (``start``,
    ``end``), its ``source_id``, the source range, and the ``identity`` of the alignment.

    Texts are never truncated, and every exact duplicate of ``min_words`` words is found. Texts with
    no duplicate passage, including null and empty ones, and rows with a null id are returned
    unchanged. Repeats within a document are kept, and rows with the same id are not compared with
    each other. Empty input produces an empty result.
    """
    doc_key = column(doc_id).cast("long").alias("doc")
    texts = docs.select(doc_key, utf8_bytes(text).alias("text")).dropna()
    with limit_arrow_batch_bytes(docs.sparkSession):
        passages = stage_parts(
            docs.sparkSession, _find_all_passages(texts, settings), "passages"
        )

    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in (text.lower(), *_REMOVAL_SCHEMA.names[1:])
    ]
    inputs = docs.select(
        doc_key,
        xxhash64(utf8_bytes(text)).alias("version"),
        column(text).cast("string").cast("binary").alias("text"),
        struct(*map(column, passthrough_cols)).alias("others"),
    )
    removal = _remove_passages(col("text"), col("passages"))
    deduplicated = inputs.join(passages, ["doc", "version"], "left").select(
        "others", "text", removal.alias("cut")
    )
    output_cols = {name: col("others")[name] for name in passthrough_cols}
    output_cols[text] = coalesce("cut.text", "text").cast("string")
    ordered_cols = [
        output_cols[name].alias(name) for name in docs.columns if name in output_cols
    ]
    return deduplicated.select(*ordered_cols, "cut.removed_words", "cut.passages")


def _find_all_passages(
    texts: DataFrame, settings: PassageSettings
) -> Iterator[DataFrame]:
    """Yield ``passages`` as a single part, so the encoded words are cleaned up once it is staged."""
    versioned = texts.withColumn("version", xxhash64("text"))
    encoded = stage(
        versioned.mapInArrow(_word_codes, "doc long, version long, words binary"),
        "words",
    )
    yield _with_remaining_passages(
        _find_sparse_seed_passages(encoded, settings), encoded, settings
    )


def _find_sparse_seed_passages(
    encoded: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find ``passages`` using sparse seeds, and clean up all intermediate staged data."""
    spark = encoded.sparkSession
    schema = from_arrow_schema(_ALIGNED_SCHEMA)
    path = new_folder(spark, "aligned")
    with scratch_scope(spark):
        matches = match_texts(encoded.select("doc", "words"), settings)
        chains = stage(_chain_matches(matches, settings), "chains")
        candidates = encoded.join(
            stage(_fetch_sources(chains, encoded), "evidence"), "doc"
        )
        aligned = stage(
            candidates.mapInArrow(partial(_align_batches, settings=settings), schema),
            "aligned",
        )
        aligned.distinct().write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _with_remaining_passages(
    aligned: DataFrame, encoded: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Append matches from the other candidate sources to each text's ``passages``, longest first."""
    if settings.min_identity == 1:
        return aligned
    start = col("passage.start")
    end = col("passage.end")
    spans = find_remaining_passages(encoded, aligned, settings).groupBy(
        "doc", "version", start, end
    )
    spans = spans.agg(F.min("passage").alias("passage"))
    longest_first = sort_array(collect_list(struct(start - end, "passage")))["passage"]
    remaining = spans.groupBy("doc", "version").agg(longest_first.alias("remaining"))
    combined = flatten(array_compact(array("passages", "remaining"))).alias("passages")
    return aligned.join(remaining, ["doc", "version"], "full").select(
        "doc", "version", combined
    )


def _chain_matches(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Chain the seed matches of each document pair.

    A pair has at most four matches per word of its later document.
    """
    pairs = matches.repartition("doc", "source").groupBy("doc", "source")
    pairs = pairs.agg(collect_set("match").alias("matches"))
    is_candidate = (size("matches") > 1) | (
        col("matches")[0][2] >= settings.long_seed_words
    )
    pairs = pairs.where(is_candidate).withColumn("matches", flatten("matches"))
    return pairs.mapInArrow(
        partial(_build_chains, settings=settings), from_arrow_schema(_CHAIN_SCHEMA)
    )


def _fetch_sources(chains: DataFrame, encoded: DataFrame) -> DataFrame:
    """Group chains by document, attaching only the source words that each alignment can reach."""
    sources = encoded.select(col("doc").alias("source"), "words")
    words = substring(
        "words", _CODE_BYTES * col("first") + 1, _CODE_BYTES * col("count")
    )
    chain = struct("source", "first", "anchors", words.alias("words"))
    by_document = chains.join(sources, "source").groupBy("doc")
    return by_document.agg(sort_array(collect_set(chain)).alias("evidence"))


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "text"):
        words = to_binary_array(*split_words(batch["text"]))
        yield pa.record_batch(
            {"doc": batch["doc"], "version": batch["version"], "words": words}
        )


def _build_chains(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in prefetch_batches(batches):
        chain_rows = []
        flat_matches = batch["matches"].values.to_numpy()
        pairs = zip(batch["doc"].to_pylist(), batch["source"].to_pylist())
        for (doc, source), (start, end) in zip(
            pairs, pairwise(batch["matches"].offsets.tolist())
        ):
            anchors = merge_matches(flat_matches[start:end].reshape(-1, 3).tolist())
            for chain in select_best_chains(anchors, settings.longest_gap):
                if len(chain) > 1 or chain[0].length > settings.seed_words:
                    source_offset = max(
                        chain[0].source_start - settings.margin(chain[0]), 0
                    )
                    num_words = (
                        chain[-1].source_end
                        + settings.margin(chain[-1])
                        - source_offset
                    )
                    chain_rows.append(
                        (
                            doc,
                            source,
                            source_offset,
                            num_words,
                            np.array(chain, "<i4").tobytes(),
                        )
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(chain_rows, pa.struct(_CHAIN_SCHEMA))
        )


def _remove_passages(text_bytes: Column, passages: Column) -> Column:
    def remove_from_batches(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(arrays), ["text", "passages"]) for arrays in columns
        )
        for batch in split_batches(prefetch_batches(batches), "text"):
            rows = zip(batch["text"], batch["passages"].to_pylist())
            results = [
                _remove_passages_from_text(text.as_py(), duplicates)
                for text, duplicates in rows
            ]
            yield pa.array(results, pa.struct(_REMOVAL_SCHEMA))

    return arrow_udf(remove_from_batches, from_arrow_schema(_REMOVAL_SCHEMA))(
        text_bytes, passages
    )


def _remove_passages_from_text(
    text: bytes | None, duplicates: list[dict] | None
) -> tuple[bytes | None, int, list]:
    """Return the new text (``None`` if unchanged), the removed word count and removed passages."""
    if not text or not duplicates:
        return None, 0, []
    is_removed = np.zeros(len(text.split()), bool)
    passages = []
    for passage in duplicates:
        if not is_removed[passage["start"] : passage["end"]].all():
            is_removed[passage["start"] : passage["end"]] = True
            passages.append(tuple(passage.values()))
    return remove_words(text, is_removed), int(is_removed.sum()), sorted(passages)


def _align_batches(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "words"):
        texts = (
            np.frombuffer(words, "<u4").tolist() for words in batch["words"].to_pylist()
        )
        rows = zip(texts, batch["evidence"].to_pylist())
        passages = [_align_text(words, chains, settings) for words, chains in rows]
        yield pa.record_batch(
            [batch["doc"], batch["version"], passages], schema=_ALIGNED_SCHEMA
        )


def _align_text(
    words: list[int], chains: list[dict], settings: PassageSettings
) -> list[tuple]:
    is_removed = np.zeros(len(words), bool)
    passages = []
    for chain in sorted(chains, key=lambda chain: -len(chain["words"])):
        for passage in _align(words, chain, settings):
            start, end, source_start, source_end, _ = passage
            if end - start >= settings.min_words and not is_removed[start:end].all():
                is_removed[start:end] = True
                source_span = chain["source"], source_start, source_end
                passages.append((start, end, *source_span, passage.identity))
                if is_removed.all():
                    return passages
    return passages


def _align(
    words: list[int], chain: dict, settings: PassageSettings
) -> Iterator[Passage]:
    """Align a chain within its margins, verifying its anchors to rule out seed hash collisions."""
    anchors = np.frombuffer(chain["anchors"], "<i4").reshape(-1, 3)
    doc_offset = max(int(anchors[0, 0]) - settings.longest_gap, 0)
    source_offset = chain["first"]
    doc_words = words[
        doc_offset : anchors[-1, 0] + anchors[-1, 2] + settings.longest_gap
    ]
    source_words = np.frombuffer(chain["words"], "<u4").tolist()
    valid_anchors = [
        anchor
        for anchor in map(
            Anchor._make, (anchors - [doc_offset, source_offset, 0]).tolist()
        )
        if anchor.end <= len(doc_words)
        and doc_words[anchor.start : anchor.end]
        == source_words[anchor.source_start : anchor.source_end]
    ]
    for passage in (
        align_chain(doc_words, source_words, valid_anchors, settings.min_identity)
        if valid_anchors
        else ()
    ):
        start, end, source_start, source_end, edits = passage
        yield Passage(
            start + doc_offset,
            end + doc_offset,
            source_start + source_offset,
            source_end + source_offset,
            edits,
        )
