"""Tests for ByteNetwork and the language identification built on it."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from candlewick.frames import create_report_frame
from candlewick.llm import queries
from candlewick.llm.byte_network import ByteNetwork, NetworkSettings
from candlewick.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import SYLLABLES, make_random_text, make_texts_df

LABELLED_SCHEMA = "text string, lang string"
BRIEF = NetworkSettings(steps=120)


def make_labelled_rows(base_seed: int) -> list[tuple[str, str]]:
    return [
        (make_random_text(base_seed + n, 5 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(0),
        (None, "dd"),
        ("", "dd"),
        ("123", "dd"),
        (make_random_text(1), None),
    ]
    return fit_language_model(
        create_report_frame(spark, rows, LABELLED_SCHEMA), settings=BRIEF
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=s) / 3 for s in [(257, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(0, 4, (5, 9))
    labels = rng.integers(0, 3, 5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradients in zip(network, network.gradient(windows, labels)):
        for index in list(np.ndindex(weights.shape))[:24]:
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_predicts_language_of_unseen_texts(model):
    texts, labels = zip(*make_labelled_rows(5000))
    assert model.languages == tuple(SYLLABLES)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(labels)


def test_training_preserves_filter_widths(model):
    widths = (model.network.filters != 0).sum(axis=0) // BRIEF.embedding_size
    assert sorted(set(widths)) == list(BRIEF.widths)


def test_long_text_prediction_reflects_entire_text(model):
    text = make_random_text(1, 2_000, "aa") + " " + make_random_text(2, 100_000, "bb")
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction["lang_pred"] == "bb" and 0.9 < prediction["score"] < 0.99


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        "12 + 34 = 46 …",
        "ы",
        make_random_text(1, 30, "cc"),
        make_random_text(1, 30, "cc"),
    ]
    docs_df = make_texts_df(spark, texts).withColumns(
        {"score": lit("old"), "lang_pred": lit(0)}
    )
    rows = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row.text for row in rows] == texts
    assert (
        rows[3].lang_pred in SYLLABLES
        and rows[4].lang_pred == rows[5].lang_pred == "cc"
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_report_frame(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_texts_df(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_texts_df(spark, []), empty_model).collect() == []


def test_training_sample_is_independent_of_partitioning(spark):
    docs_df = create_report_frame(spark, make_labelled_rows(0), LABELLED_SCHEMA)
    settings = NetworkSettings(steps=3)
    baseline_model, repartitioned_model = (
        fit_language_model(
            docs_df.repartition(num_partitions), sample_documents=30, settings=settings
        )
        for num_partitions in (1, 5)
    )
    assert all(map(np.array_equal, baseline_model.network, repartitioned_model.network))


def test_held_out_accuracy_on_the_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97
