"""Pack documents into training windows that each contain the target mixture of sources.

Each source has a token queue. Deficit round-robin (Shreedhar and Varghese, 1996) visits the queues
in turn: a visit adds the queue's quantum to its deficit and emits as many whole tokens as the
deficit allows. Any remainder, whether fractional or left by a full window, carries over to the next
round or window. After ``r`` rounds a queue has therefore emitted ``floor(r * quantum)`` tokens, so
each task can compute the exact deficits of a serial run without waiting for other tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from candlewick.functions.names import column
from candlewick.llm.batches import (
    to_binary_array,
    flatten_binary,
    expand_ranges,
    split_batches,
    utf8_bytes,
)
from candlewick.llm.offsets import with_offsets
from candlewick.llm.tokenizer import Codec
from candlewick.operators.sorted_udf import prefetch_batches
from candlewick.scratch import stage

# Quanta and deficits are fixed-point values: exact multiples of 2 ** -FRACTION_BITS tokens.
FRACTION_BITS = 20

_CELL_TOKENS = 250_000
_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Schedule:
    """The queues in round-robin order: one per entry in ``sources``, then one shared by the rest."""

    sources: tuple[str, ...]
    tokens: np.ndarray
    quanta: np.ndarray

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds."""
        whole, fraction = np.divmod(self.quanta[queue], 1 << FRACTION_BITS)
        return np.minimum(
            rounds * whole + (rounds * fraction >> FRACTION_BITS), self.tokens[queue]
        )

    def round_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``token_idx``."""
        threshold = (token_idx.astype(object) + 1 << FRACTION_BITS) - 1
        return (threshold // self.quanta[queue].astype(object)).astype(np.int64)

    def sent_by_others(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens all other queues emit before a queue's turn in a round."""
        all_queues = range(len(self.quanta))
        total = sum(self.sent(other, rounds + (other < queue)) for other in all_queues)
        return total - self.sent(queue, rounds)


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    shortest_turn: int = 16,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split them into pieces that fill windows exactly.

    ``weights`` sets each source's fraction of a window; unlisted sources use one shared queue with
    the weight remaining out of 1. By default, sources are weighted by their fraction of the corpus,
    and those that would get fewer than ``shortest_turn`` tokens per window use the shared queue,
    which bounds the number of queues. A queue emits at least one token per round. Once it is
    exhausted, its capacity is redistributed proportionally, so every token is packed and only the
    last window can be short.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the window) and ``ids`` (little-endian unsigned
    32-bit). Other columns are ignored. Documents of any length are queued by a hash of id and text,
    independent of partitioning. A null or empty text encodes to just ``end_id``, a null source uses
    the shared queue, and rows with null or duplicate ids are all packed. Empty input produces an
    empty result.
    """
    codec = Codec(docs.sparkSession, tokenizer_path)
    if (
        window < 1
        or shortest_turn < 1
        or not 0 <= end_id <= np.iinfo(codec.id_type).max
    ):
        raise ValueError(
            "Windows and turns need a token, and end_id must fit the vocabulary"
        )
    inputs = docs.select(
        column(doc_id).alias("doc_id"),
        column(source).cast("string").alias("source"),
        crc32(utf8_bytes(text)).alias("version"),
        utf8_bytes(text).alias("text"),
    )
    metadata_ddl = inputs.select("doc_id", "source").schema.toDDL()
    encoded = inputs.mapInArrow(
        partial(_encode_batches, codec=codec, end_id=end_id),
        f"{metadata_ddl}, version long, doc_tokens long, ids binary",
    )
    encoded = stage(encoded, "tokens")
    schedule = plan_schedule(encoded, window, weights, shortest_turn)

    sources = lit(list(schedule.sources)).cast("array<string>")
    source_pos = array_position(sources, col("source"))
    queue = when(source_pos > 0, source_pos - 1).otherwise(len(schedule.sources))
    queued = with_offsets(
        encoded.withColumn("queue", queue),
        "position",
        keys=["queue"],
        identity=["doc_id", "version", "source"],
        weight=col("doc_tokens"),
        cells=int(schedule.tokens.sum()) // _CELL_TOKENS,
    )
    return queued.mapInArrow(
        partial(
            _split_into_pieces, schedule=schedule, window=window, id_type=codec.id_type
        ),
        f"{metadata_ddl}, {_PIECE_SCHEMA}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per window.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``. ``ids`` is right-padded
    with ``pad_id``, and ``piece_offsets`` marks where the attention mask should reset.
    """
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("piece_offsets")
    return windows.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def plan_schedule(
    docs: DataFrame,
    window: int,
    weights: Mapping[str, float] | None,
    shortest_turn: int,
) -> Schedule:
    """Sum ``doc_tokens`` per ``source`` and build a schedule whose quanta add up to one window."""
    if weights is not None and not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Weights must be positive; to leave a source out, filter it first"
        )
    total = docs.agg(F.sum("doc_tokens")).first()[0] or 0
    source_totals = (
        docs.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).dropna()
    )
    if weights is None:
        token_counts = dict(
            source_totals.where(
                col("tokens") >= total * shortest_turn / window
            ).collect()
        )
        weights = {name: count / total for name, count in token_counts.items()}
    else:
        token_counts = dict(
            source_totals.where(col("source").isin(list(weights))).collect()
        )
    sources = tuple(sorted(token_counts))
    shared_tokens = total - sum(token_counts.values())
    shared_weight = max(1 - math.fsum(weights.values()), 0.0) if shared_tokens else 0.0
    queue_weights = np.array([*(weights[name] for name in sources), shared_weight])
    quanta = np.maximum(window * queue_weights / (queue_weights.sum() or 1), 1)
    return Schedule(
        sources,
        np.array([*(token_counts[name] for name in sources), shared_tokens], np.int64),
        np.ceil(quanta * (1 << FRACTION_BITS)).astype(np.int64),
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "text"):
        ids, offsets = codec.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        with_counts = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("ids", to_binary_array(ids, offsets))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    schedule: Schedule,
    window: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(prefetch_batches(batches), "ids"):
        queues, doc_starts, sizes = (
            batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
        )
        doc_idx, starts, ends = _compute_output_spans(
            schedule, queues, doc_starts, sizes
        )
        span_idx, window_idx = expand_ranges(
            starts // window, (ends - 1) // window - starts // window + 1
        )
        window_offsets = np.maximum(starts[span_idx] - window_idx * window, 0)
        lengths = (
            np.minimum(ends[span_idx] - window_idx * window, window) - window_offsets
        )
        doc_idx = doc_idx[span_idx]
        batch_offsets = np.append(0, np.cumsum(lengths))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "source": batch["source"].take(doc_idx),
                "start": batch_offsets[:-1] - (np.cumsum(sizes) - sizes)[doc_idx],
                "length": lengths,
                "doc_tokens": sizes[doc_idx],
                "sequence_id": window_idx,
                "offset": window_offsets,
                "ids": to_binary_array(
                    flatten_binary(batch["ids"])[0].view(id_type).astype("<u4"),
                    batch_offsets,
                ),
            }
        )


def _compute_output_spans(
    schedule: Schedule, queues: np.ndarray, doc_starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and end of each contiguous span in the output stream."""
    first_rounds = schedule.round_of(queues, doc_starts)
    round_counts = schedule.round_of(queues, doc_starts + sizes - 1) - first_rounds + 1
    doc_idx, rounds = expand_ranges(first_rounds, round_counts)
    queue = queues[doc_idx]
    other_tokens = schedule.sent_by_others(queue, rounds)
    starts = other_tokens + np.maximum(
        schedule.sent(queue, rounds), doc_starts[doc_idx]
    )
    ends = other_tokens + np.minimum(
        schedule.sent(queue, rounds + 1), (doc_starts + sizes)[doc_idx]
    )
    is_boundary = (doc_idx[1:] != doc_idx[:-1]) | (starts[1:] != ends[:-1])
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    return doc_idx[is_start], starts[is_start], ends[is_end]
