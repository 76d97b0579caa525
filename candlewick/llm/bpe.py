"""Byte-pair encoding with chunk-level deduplication across documents.

Texts are split into content-defined chunks, and Spark counts the chunks by digest. Each duplicate
chunk is encoded once and joined back to the documents that contain it. The remaining text is
encoded per document. Chunk boundaries can split words, so adjacent parts are then stitched: a
growing window around each boundary is re-encoded until the result matches both parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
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
    count,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from candlewick.functions.names import column
from candlewick.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_binary,
    slice_by_size,
    split_batches,
    utf8_bytes,
)
from candlewick.llm.chunks import find_chunk_boundaries
from candlewick.llm.tokenizer import Codec, find_word_boundaries
from candlewick.operators.lookup import join_lookup
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage

# Stitching starts this many bytes to each side of a chunk boundary, widened to whole words.
_INITIAL_STITCH_RADIUS = 8


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
) -> DataFrame:
    """Encode each document to the same ids that the ``tokenizers`` library gives for its full text.

    Returns one row per input row, including rows with null or duplicate document ids: ``doc_id``,
    ``ids``, ``reused_bytes`` (bytes covered by shared chunks, of about ``chunk_bytes`` each) and,
    with ``round_trip``, the ``decoded`` text. A null or empty text has no token ids. Other columns
    are ignored, and an empty input gives an empty result.
    """
    codec = Codec(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(
        column(doc_id_col).alias("doc_id"), utf8_bytes(text_col).alias("text")
    )
    texts_df = texts_df.withColumn("row", xxhash64("doc_id", "text"))
    chunks_df = texts_df.select("row", "text").mapInArrow(
        partial(_list_chunks, chunk_bytes=chunk_bytes),
        "row long, start int, end int, digest binary",
    )
    chunks_df = stage(chunks_df, "chunks")
    compressed_df = texts_df.withColumn("text", _compress_text(col("text")))

    counts_df = chunks_df.groupBy("digest").agg(
        F.min("row").alias("row"), count("*").alias("uses")
    )
    owners = counts_df.where(col("uses") > 1).groupBy("row")
    owners = stage(owners.agg(collect_list("digest").alias("digests")), "owners")
    encoded_df = compressed_df.join(owners, "row").mapInArrow(
        partial(_encode_owned_chunks, codec=codec, chunk_bytes=chunk_bytes),
        "digest binary, ids binary",
    )
    shared_chunks = join_lookup(
        chunks_df, stage(encoded_df, "shared"), ["digest"], "inner"
    ).groupBy("row")
    shared_chunks = shared_chunks.agg(
        collect_set(struct("start", "end", "digest", "ids")).alias("shared")
    )

    output_schema = (
        f"{texts_df.select('doc_id').schema.toDDL()}, ids array<int>, reused_bytes long"
    )
    return compressed_df.join(stage(shared_chunks, "uses"), "row", "left").mapInArrow(
        partial(_assemble_documents, codec=codec, round_trip=round_trip),
        f"{output_schema}, decoded string" if round_trip else output_schema,
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens. Null ids decode to empty text."""
    codec = Codec(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in prefetch_batches(batches):
            offsets = id_lists.offsets.to_numpy()
            for row_slice in slice_by_size(np.diff(offsets), SLICE_BYTES):
                slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
                yield codec.decode(
                    id_lists[row_slice].flatten().to_numpy(),
                    slice_offsets - slice_offsets[0],
                )

    non_null_ids = array_compact(coalesce(column(ids_col), array()))
    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")(non_null_ids))


def stitch_token_ids(
    codec: Codec, text: bytes, ends: Sequence[int], parts: Sequence[np.ndarray]
) -> list[int]:
    """Merge the token ids of consecutive, separately encoded parts into the ids of the full text.

    A window around each boundary is re-encoded. It is accepted if its halves, encoded separately,
    match the existing ids and its outermost tokens are unchanged, which means the boundary affects
    nothing outside it. Otherwise the window is doubled, up to all the text processed so far.
    """
    word_boundaries = find_word_boundaries(np.frombuffer(text, np.uint8))
    offsets = np.concatenate([[0], word_boundaries, [len(text)]])
    stitched = parts[0].tolist()
    for (boundary, end), part in zip(pairwise(ends), parts[1:]):
        next_ids = part.tolist()
        radius = _INITIAL_STITCH_RADIUS
        while True:
            low = offsets[
                np.searchsorted(offsets, max(boundary - radius, 0), "right") - 1
            ]
            high = min(
                offsets[np.searchsorted(offsets, min(boundary + radius, end))], end
            )
            left = codec.encode_one(text[low:boundary]) if low else stitched
            right = codec.encode_one(text[boundary:high]) if high < end else next_ids
            window_ids = codec.encode_one(text[low:high])
            prefix_len = len(stitched) - len(left)
            left_matches = low == 0 or (
                left and stitched[prefix_len:] == left and window_ids[:1] == left[:1]
            )
            right_matches = high == end or (
                right
                and next_ids[: len(right)] == right
                and window_ids[-1:] == right[-1:]
            )
            if left_matches and right_matches:
                break
            radius *= 2
        stitched[prefix_len:] = window_ids + next_ids[len(right) :]
    return stitched


def _compress_text(text_bytes: Column) -> Column:
    """Compress text with zstd, which shuffles a third less data than Spark's default codec."""

    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=1)
        for texts in prefetch_batches(batches):
            yield pa.array(
                [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
            )

    return arrow_udf(compress, "binary")(text_bytes)


def _decompress_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in prefetch_batches(batches):
        frames = batch["text"].to_pylist()
        sizes = np.fromiter(map(zstandard.frame_content_size, frames), np.int64)
        for row_slice in slice_by_size(sizes, SLICE_BYTES):
            yield batch[row_slice], [
                decompressor.decompress(frame) for frame in frames[row_slice]
            ]


def _find_shareable_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index, start offset and bytes of each chunk worth deduplicating.

    Chunks without a word boundary are skipped, since stitching would re-encode them in full.
    """
    data, offsets = flatten_binary(texts)
    boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
    shareable = np.flatnonzero(
        np.diff(np.searchsorted(find_word_boundaries(data), boundaries))
    )
    text_indices = np.searchsorted(offsets, boundaries[shareable], "right") - 1
    return (
        text_indices,
        boundaries[shareable] - offsets[text_indices],
        to_binary_array(data, boundaries).take(shareable),
    )


def _list_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "text"):
        text_indices, starts, chunks = _find_shareable_chunks(
            batch["text"], chunk_bytes
        )
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_indices),
                "start": starts.astype(np.int32),
                "end": (starts + np.diff(flatten_binary(chunks)[1])).astype(np.int32),
                "digest": pa.array(
                    map(xxh3_128_digest, chunks.to_pylist()), pa.binary()
                ),
            }
        )


def _encode_owned_chunks(
    batches: Iterator[pa.RecordBatch], codec: Codec, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    seen_digests = set()
    for batch, texts in _decompress_batches(batches):
        pending = set(batch["digests"].flatten().to_pylist()) - seen_digests
        chunks = _find_shareable_chunks(pa.array(texts, pa.binary()), chunk_bytes)[
            2
        ].to_pylist()
        chunks_by_digest = {
            digest: chunk
            for chunk in chunks
            if (digest := xxh3_128_digest(chunk)) in pending
        }
        seen_digests.update(chunks_by_digest)
        ids = to_binary_array(
            *codec.encode(pa.array(chunks_by_digest.values(), pa.binary()))
        )
        yield pa.record_batch(
            {"digest": pa.array(chunks_by_digest, pa.binary()), "ids": ids}
        )


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], codec: Codec, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _decompress_batches(batches):
        layouts = [
            _plan_chunk_layout(*doc) for doc in zip(texts, batch["shared"].to_pylist())
        ]
        unshared_texts = [
            text[start:end]
            for text, layout in zip(texts, layouts)
            for start, end, ids in layout
            if ids is None
        ]
        unshared_ids = iter(
            np.split(*codec.encode(pa.array(unshared_texts, pa.binary())))[1:]
        )
        encoded, reused_bytes = [], []
        for text, layout in zip(texts, layouts):
            ends = [end for _, end, _ in layout]
            parts = [
                next(unshared_ids) if ids is None else np.frombuffer(ids, codec.id_type)
                for _, _, ids in layout
            ]
            encoded.append(
                stitch_token_ids(codec, text, ends, parts)
                if len(parts) > 1
                else parts[0]
            )
            reused_bytes.append(
                sum(end - start for start, end, ids in layout if ids is not None)
            )
        ids = np.concatenate([np.asarray(part, np.int32) for part in encoded])
        offsets = np.cumsum([0, *map(len, encoded)])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "reused_bytes": pa.array(reused_bytes, pa.int64()),
        }
        if round_trip:
            columns["decoded"] = codec.decode(ids, offsets)
        yield pa.record_batch(columns)


def _plan_chunk_layout(
    text: bytes, shared_chunks: list[dict] | None
) -> list[tuple[int, int, bytes | None]]:
    """Split a text into ``(start, end, ids)`` spans. ``ids`` is ``None`` outside shared chunks."""
    layout, offset = [], 0
    for start, end, digest, ids in sorted(
        tuple(chunk.values()) for chunk in shared_chunks or ()
    ):
        if start >= offset and xxh3_128_digest(text[start:end]) == digest:
            if start > offset:
                layout.append((offset, start, None))
            layout.append((start, end, ids))
            offset = end
    if offset < len(text) or not layout:
        layout.append((offset, len(text), None))
    return layout
