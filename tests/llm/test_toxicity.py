"""Test the factorization machine against its formula, and toxicity against held-out labels."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm import jobs
from martflow.llm.corpus import read_labels
from martflow.llm.factorization import FactorizationMachine, fit_factorization_machine
from martflow.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    documents,
    random_text,
)
from tests.support import row_multiset, create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def term_sets(samples):
    return pa.array(samples, pa.list_(pa.int32()))


def test_predictions_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    model = FactorizationMachine(
        np.arange(6, dtype=np.int32), np.array([0.3]), weights, factors
    )

    def predict_brute_force(terms):
        known_terms = [term for term in terms if term < 6]
        pairwise_sum = sum(
            factors[:, a] @ factors[:, b] for a, b in combinations(known_terms, 2)
        )
        return 1 / (
            1
            + np.exp(
                -0.3
                - weights[known_terms].sum()
                - pairwise_sum / (len(known_terms) + 8)
            )
        )

    samples = [[], [2], [0, 5, 77], [99], [0, 1, 2, 3, 4, 5], []]
    assert model.predict(term_sets(samples)) == pytest.approx(
        [predict_brute_force(s) for s in samples]
    )


def test_pairwise_interactions_outperform_linear_model():
    # The labels are not linearly separable: insults are toxic only about groups, irony only about things.
    rng = np.random.default_rng(0)
    is_insult, is_group = rng.integers(2, size=(2, 1500))
    noise_terms = [set(rng.integers(200, size=12).tolist()) for _ in is_insult]
    samples = term_sets(
        [
            [1000 + a, 2000 + b, *noise]
            for a, b, noise in zip(is_insult, is_group, noise_terms)
        ]
    )
    labels = (is_insult == is_group).astype(int)

    def compute_held_out_accuracy(rank):
        model = fit_factorization_machine(
            samples[:1000], labels[:1000], rank, 1000, steps=200, seed=0
        )
        return np.mean((model.predict(samples[1000:]) >= 0.5) == labels[1000:])

    assert (
        compute_held_out_accuracy(rank=4) > 0.97
        and compute_held_out_accuracy(rank=0) < 0.8
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, large_sample_dir
):
    scores_df = jobs.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion = row_multiset(
        scores_df.join(read_labels(spark, large_sample_dir), "doc_id")[
            "toxic", "predicted"
        ]
    )
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    # The toxic terms are synthetic placeholders.
    examples = [
        (100 + i, random_text(i, 9) + " zorp blarg" * (i % 2)) for i in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples]
    labels += [(None, 1), (1, 0), (4, None), (7, 0), (7, 0), (8, 0), (101, 0), (999, 1)]
    rows = [*EDGE_CASE_ROWS, *examples, (50, random_text(99, 20_000) + " Zorp BLARG")]
    docs_df = documents(rows)
    model = fit_toxicity_model(docs_df, create_df(labels, LABEL_SCHEMA))

    toxic_rows = [row for row in rows if "zorp" in (row[1] or "").lower()]
    scores = score_toxicity(docs_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    expected = [(row[0], row in toxic_rows) for row in rows]
    assert row_multiset((row.doc_id, row.predicted) for row in scores) == row_multiset(
        expected
    )
    assert row_multiset(
        assert_unchanged_rows(drop_toxic(docs_df, model), docs_df)
    ) == row_multiset(rows) - row_multiset(toxic_rows)


def test_empty_training_set_flags_no_documents(spark):
    model = fit_toxicity_model(documents([]), create_df([], LABEL_SCHEMA))
    assert score_toxicity(documents([]), model).collect() == []
    assert drop_toxic(documents(EDGE_CASE_ROWS), model).count() == len(EDGE_CASE_ROWS)
