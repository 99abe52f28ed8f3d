"""A second-order factorization machine (Rendle, 2010) over sets of hashed terms, in NumPy.

For a document with ``n`` in-vocabulary terms, the log-odds of label 1 are::

    bias + sum_i weight_i + sum_{i<j} <factor_i, factor_j> / (n + 8)

The pairwise interactions are computed in linear time as half of (square of sum - sum of squares).
They are normalized by document length because the number of pairs grows quadratically.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martflow.llm.batches import list_lengths, lengths_to_offsets, ranges, slice_by_size
from martflow.llm.optimizer import Adam

_LENGTH_OFFSET = 8
_DOCUMENTS_PER_STEP = 256
_TERMS_PER_CHUNK = 1 << 19
_LEARNING_RATE = 0.1
_FACTOR_SCALE = 0.02
# L2 penalties on weights and factors, relative to the loss summed over all documents.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 1.0, 3.0
# Range of a weight's prior scale, and the log-likelihood ratio at which the scale saturates.
_MIN_LEEWAY = 0.05
_MAX_LEEWAY = 5.0
_CONVINCING = 12.0


class FactorizationMachine(NamedTuple):
    """A vocabulary of hashed ``terms``, with one weight and one column of ``factors`` per term."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, term_sets: pa.Array) -> np.ndarray:
        """Return P(label = 1) for each list of distinct terms, ignoring out-of-vocabulary terms."""
        scores = np.empty(len(term_sets))
        for chunk in slice_by_size(list_lengths(term_sets), _TERMS_PER_CHUNK):
            scores[chunk] = self._forward(
                *_lookup_term_indices(term_sets[chunk], self.terms)
            ).probabilities
        return scores

    def _forward(self, term_indices: np.ndarray, lengths: np.ndarray) -> _ForwardPass:
        factors = self.factors.take(term_indices, axis=1)
        sums = _sum_by_document(factors, lengths)
        sum_of_squares = _sum_by_document(
            np.einsum("kn,kn->n", factors, factors), lengths
        )
        pairwise = ((sums * sums).sum(axis=0) - sum_of_squares) / (
            2 * (lengths + _LENGTH_OFFSET)
        )
        logits = (
            self.bias + _sum_by_document(self.weights[term_indices], lengths) + pairwise
        )
        return _ForwardPass(0.5 + 0.5 * np.tanh(logits / 2), factors, sums)

    def _gradient(
        self, term_indices: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        forward = self._forward(term_indices, lengths)
        vocab_size = len(self.terms)
        errors = (forward.probabilities - labels) / len(labels)
        d_factors = np.repeat(forward.sums, lengths, axis=1) - forward.factors
        d_factors *= np.repeat(errors / (lengths + _LENGTH_OFFSET), lengths).astype(
            d_factors.dtype
        )
        return (
            errors.sum(keepdims=True),
            np.bincount(term_indices, np.repeat(errors, lengths), vocab_size),
            np.array(
                [np.bincount(term_indices, row, vocab_size) for row in d_factors],
                d_factors.dtype,
            ),
        )


class _ForwardPass(NamedTuple):
    probabilities: np.ndarray
    factors: np.ndarray
    sums: np.ndarray


def fit_factorization_machine(
    term_sets: pa.Array,
    labels: np.ndarray,
    rank: int,
    max_terms: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    """Fit a model with ``rank`` latent factors to 0/1 labels, using class-balanced sampling.

    The vocabulary is the ``max_terms`` most frequent terms that occur in at least two documents.
    If either class is missing, it is empty and the model predicts the smoothed positive rate.
    """
    n_positive = int(labels.sum())
    bias = np.log([(n_positive + 1) / (len(labels) - n_positive + 2)])
    if not 0 < n_positive < len(labels):
        return FactorizationMachine(
            np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((rank, 0))
        )

    terms, doc_freqs = np.unique(term_sets.flatten().to_numpy(), return_counts=True)
    top_indices = np.argsort(-doc_freqs, kind="stable")[:max_terms]
    terms = terms[top_indices[doc_freqs[top_indices] > 1]]
    term_indices, lengths = _lookup_term_indices(term_sets, terms)
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, _FACTOR_SCALE, (rank, len(terms))).astype(np.float32)
    model = FactorizationMachine(terms, bias, np.zeros(len(terms)), factors)

    prior_scales = _term_weight_bounds(term_indices, lengths, labels, len(terms))
    raw_weights = np.zeros(len(terms))
    sample_probs = 0.5 / np.where(labels > 0, n_positive, len(labels) - n_positive)
    optimizer = Adam([bias, raw_weights, factors])
    for step in range(steps):
        rows = rng.choice(len(labels), _DOCUMENTS_PER_STEP, p=sample_probs)
        d_bias, d_weights, d_factors = model._gradient(
            term_indices[ranges(offsets[rows], lengths[rows])],
            lengths[rows],
            labels[rows],
        )
        d_raw_weights = (
            d_weights * prior_scales + _WEIGHT_PENALTY / len(labels) * raw_weights
        )
        d_factors = (
            d_factors.reshape(factors.shape) + _FACTOR_PENALTY / len(labels) * factors
        )
        optimizer.step(
            [d_bias, d_raw_weights, d_factors], _LEARNING_RATE * (1 - step / steps)
        )
        np.multiply(prior_scales, raw_weights, out=model.weights)
    return model


def _lookup_term_indices(
    term_sets: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened indices into ``terms`` and each document's in-vocabulary term count."""
    lengths = list_lengths(term_sets)
    term_indices = np.empty(lengths.sum(), np.int32)
    offset = 0
    for chunk in slice_by_size(lengths, _TERMS_PER_CHUNK):
        indices = (
            pc.index_in(term_sets[chunk].flatten(), pa.array(terms))
            .fill_null(-1)
            .to_numpy()
        )
        valid_indices = indices[indices >= 0]
        lengths[chunk] = _sum_by_document(
            (indices >= 0).astype(np.int32), lengths[chunk]
        )
        term_indices[offset : offset + len(valid_indices)] = valid_indices
        offset += len(valid_indices)
    return term_indices[:offset], lengths


def _sum_by_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the last axis over consecutive, possibly empty segments of the given ``lengths``."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    nonempty = lengths > 0
    sums[..., nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], -1, values.dtype
    )
    return sums


def _term_weight_bounds(
    term_indices: np.ndarray, lengths: np.ndarray, labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each weight's prior scale, based on its term's association with the label.

    Long documents contain enough rare terms to cause overfitting. Shrinking terms with no
    significant association makes the model rely on informative terms and pairwise interactions.
    """
    doc_freqs, positive_freqs = np.zeros((2, vocab_size), np.int64)
    np.add.at(doc_freqs, term_indices, 1)
    np.add.at(positive_freqs, term_indices[np.repeat(labels > 0, lengths)], 1)
    expected_positive = doc_freqs * (positive_freqs.sum() + 0.5) / (doc_freqs.sum() + 1)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in (
            (positive_freqs, expected_positive),
            (doc_freqs - positive_freqs, doc_freqs - expected_positive),
        )
    )
    return (
        _MIN_LEEWAY
        + _MAX_LEEWAY * np.minimum(log_likelihood_ratio / _CONVINCING, 1) ** 3
    )
