"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference, tasks split each
text into fixed-size windows, classify them in batches, and average the results weighted by bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from candlewick.frames import create_report_frame
from candlewick.functions.names import column
from candlewick.llm.batches import flatten_binary, expand_ranges, utf8_bytes
from candlewick.llm.byte_network import (
    ByteNetwork,
    NetworkSettings,
    extract_windows,
    train_network,
)
from candlewick.operators.lookup import join_lookup

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Keep batches small enough for the convolution activations to fit in the CPU cache.
_BATCH_WINDOWS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Without training data, it has neither."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        is_classifiable = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
            False
        )
        is_classifiable = is_classifiable.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        data, offsets = flatten_binary(texts)
        text_sizes = np.diff(offsets)
        window_size = self.window_bytes
        text_idx, window_idx = expand_ranges(
            np.zeros_like(text_sizes), -(-text_sizes // window_size) * is_classifiable
        )
        starts = offsets[text_idx] + window_idx * window_size
        lengths = np.minimum(offsets[text_idx + 1] - starts, window_size)
        votes = np.zeros((len(texts), len(self.languages) or 1))
        for batch_start in range(0, len(text_idx), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            windows = extract_windows(data, starts[batch], lengths[batch], window_size)
            weighted_probs = self.network.probabilities(windows) * lengths[batch, None]
            np.add.at(votes, text_idx[batch], weighted_probs)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            (votes.argmax(1) + 1) * is_classifiable
        )
        scores = np.minimum(votes.max(axis=1) / np.maximum(text_sizes, 1), 1.0)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_documents: int = 8000,
    excerpt_bytes: int = 1024,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Fit a model on at most ``sample_documents`` labelled rows whose text contains a letter.

    The sample is stratified equally across languages, as far as their row counts allow. Each
    sampled text contributes one excerpt of at most ``excerpt_bytes``, from any offset. Sampling and
    offsets are derived from a hash of the text, so the model is independent of partitioning and
    duplicate texts count once.
    """
    labelled = docs.select(
        column(label).cast("string").alias("label"), utf8_bytes(text).alias("text")
    )
    labelled = labelled.where(col("label").isNotNull())
    label_counts = labelled.groupBy("label").count().orderBy(desc("count"), "label")
    label_counts = label_counts.take(sample_documents)
    fractions = [
        (language, sample_documents / len(label_counts) / count)
        for language, count in label_counts
    ]
    fractions = create_report_frame(
        docs.sparkSession, fractions, "label string, share double"
    )

    sample_key = (
        shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53) / col("share")
    )
    start = pmod(crc32("text"), greatest(length("text") - excerpt_bytes + 1, lit(1)))
    excerpt = substring("text", start.cast("int") + 1, excerpt_bytes)
    sampled = join_lookup(labelled, fractions, ["label"], "inner").where(
        when(sample_key < 1, col("text").cast("string").rlike(_LETTER_PATTERN))
    )
    excerpts = sampled.select(
        sample_key.alias("draw"), "label", excerpt.alias("text")
    ).distinct()
    train_rows = excerpts.orderBy("draw", "label").take(sample_documents)
    if not train_rows:
        return LanguageModel((), None, settings.window_bytes)
    languages, labels = np.unique(
        np.array([row.label for row in train_rows], object), False, True
    )
    data, offsets = flatten_binary(
        pa.array([row.text for row in train_rows], pa.binary())
    )
    network = train_network(data, offsets, labels, settings)
    return LanguageModel(tuple(languages), network, settings.window_bytes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the mean probability over the text, without a shuffle.

    Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model had no training data. Ties go to the language that sorts first. All
    rows are returned, including duplicates, and existing columns with these names are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    predict_udf = arrow_udf(predict, "lang_pred string, score double")
    prediction = col("score")
    return docs.withColumn(
        "score", predict_udf(column(text).cast("string"))
    ).withColumns({"lang_pred": prediction["lang_pred"], "score": prediction["score"]})
