"""Tests for language identification, including GRU gradient checks and held-out accuracy."""

import random

import numpy as np
import pytest

from martflow.llm import jobs
from martflow.llm.byte_gru import PADDING, ByteGRU
from martflow.llm.corpus import read_documents
from martflow.llm.language import fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import row_multiset

WINDOWS = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PADDING, PADDING]]).T


def network():
    initial_params = ByteGRU.initial(3, 2, np.random.default_rng(0))
    return ByteGRU(*(param.astype(np.float64) for param in initial_params))


def generate_language_text(language, num_words, seed=0):
    """Generate text in one of two synthetic languages that differ only in character order."""
    text = " ".join(
        random.Random(seed).choices(["abc", "bcd", "abcd", "cdab"], k=num_words)
    )
    return text if language == "up" else text[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(lang, 60, i), lang)
        for i in range(10)
        for lang in ("up", "down")
    ]
    rows += [(20, None, "up"), (21, "", "void"), (None, "unlabelled", None), rows[0]]
    return fit_language_model(documents(rows, "lang string"), steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    net = network()
    labels = np.array([0, 1])
    rng = np.random.default_rng(1)
    for param, gradient in zip(net, net.gradient(WINDOWS, labels)[1]):
        perturbation = rng.normal(0, 1e-6, param.shape)
        losses = []
        for delta in (perturbation, -2 * perturbation, perturbation):
            param += delta
            losses.append(net.gradient(WINDOWS, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    def predict_second_position(*symbols):
        return network().probabilities(np.array([symbols]).T)[1, 0, 0]

    assert (
        len(
            {
                predict_second_position(1, 2, 3),
                predict_second_position(4, 2, 3),
                predict_second_position(1, 2, 4),
            }
        )
        == 3
    )
    assert predict_second_position(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_second_position(1, 2, 3)
    )


def test_labels_every_position_and_pools_predictions_over_document(model):
    up_text = generate_language_text("up", 700)
    down_text = generate_language_text("down", 2100)
    docs = documents(
        [(0, "123"), (1, up_text + down_text), (2, generate_language_text("up", 5))]
    ).coalesce(1)
    digits, mixed, short = identify_languages(docs, model, spans=True).collect()
    assert (
        model.languages == ("down", "up")
        and short.lang_pred == "up"
        and digits.spans == []
    )
    assert mixed.lang_pred == "down" and mixed.score == pytest.approx(0.75, abs=0.03)
    labels = [span.lang for span in mixed.spans for _ in range(span.start, span.end)]
    expected_labels = ["up"] * len(up_text) + ["down"] * len(down_text)
    assert np.mean(np.array(labels) == expected_labels) > 0.98


def test_edge_case_rows_are_undetermined_only_without_letters(model):
    predictions = identify_languages(documents(EDGE_CASE_ROWS), model).collect()
    assert row_multiset(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == row_multiset(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(documents([]), model).collect() == []


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(documents([], "lang string"))
    assert identify_languages(documents([(1, "text")]), untrained).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    held_out = jobs.language_predictions(spark, sample_dir).filter("held_out")
    labelled_predictions = held_out.join(read_documents(spark, sample_dir), "doc_id")
    assert (
        labelled_predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.95
    )
