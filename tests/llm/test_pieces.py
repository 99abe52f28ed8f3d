"""Tests for subword sampling against exhaustive enumeration, and for lossless round trips."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martflow.llm import piece_lattice
from martflow.llm.jobs import PIECE_MODEL, tokenizer_path
from martflow.llm.piece_lattice import PieceSampler, Vocabulary
from martflow.llm.pieces import decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import row_multiset, create_df

CHARACTERS = st.sampled_from(" \n▁the") | st.characters(codec="utf-8")


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def sampler(vocabulary):
    return PieceSampler(vocabulary, alpha=0.2)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def segmentations(text, piece_to_id):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if text[:length] in piece_to_id:
            yield from (
                (piece_to_id[text[:length]], *rest)
                for rest in segmentations(text[length:], piece_to_id)
            )


@pytest.mark.parametrize("text", ["token", "an été"])
def test_samples_match_exact_segmentation_distribution(vocabulary, sampler, text):
    piece_to_id = {
        piece: piece_id for piece_id, piece in vocabulary.text_pieces.items()
    }
    weights = {
        path: math.exp(0.2 * vocabulary.log_probabilities[list(path)].sum())
        for path in segmentations(f" {text}".encode(), piece_to_id)
    }
    num_samples = 40_000
    seeds = np.random.default_rng(0).integers(2**63, size=num_samples)
    counts = Counter(
        map(tuple, sampler.sample(pa.array([text] * num_samples), seeds).to_pylist())
    )
    total = sum(weights.values())
    assert len(counts) > 10 and set(counts) <= set(weights)
    assert (
        sum(abs(counts[path] / num_samples - weights[path] / total) for path in weights)
        < 0.03
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CHARACTERS), max_size=4))
def test_arbitrary_text_round_trips_with_both_decoders(
    vocabulary, sampler, library, texts
):
    piece_ids = sampler.sample(pa.array(texts, pa.string()), np.arange(len(texts)))
    assert vocabulary.decode(piece_ids).cast(pa.large_string()).to_pylist() == texts
    assert [library.decode(row) for row in piece_ids.to_pylist()] == texts


def test_sampling_is_independent_of_batching_and_chunk_size(
    vocabulary, sampler, monkeypatch
):
    texts = pa.array(["before", random_text(0, 200) + " a" + "ä" * 3000 + "─" * 3000])
    batched_sample = sampler.sample(texts, np.array([1, 2]))[1:]
    monkeypatch.setattr(piece_lattice, "_LATTICE_BYTES", 100)
    assert sampler.sample(texts[1:], np.array([2])) == batched_sample
    assert vocabulary.decode(batched_sample)[0].as_py().decode() == texts[1].as_py()


def test_edge_case_rows_round_trip(spark, model_path):
    encoded = encode_pieces(documents(EDGE_CASE_ROWS), model_path)
    for row in encoded.collect():
        assert row.lossless and row.n_pieces == len(row.piece_ids or [])
    assert row_multiset(decode_pieces(encoded, model_path)) == row_multiset(
        EDGE_CASE_ROWS
    )
    assert (
        decode_pieces(encode_pieces(documents([]), model_path), model_path).collect()
        == []
    )


def test_samples_vary_with_doc_id_and_seed_but_not_partitioning(spark, model_path):
    docs = documents([(i, random_text(0, 100)) for i in range(4)])

    def sample_piece_ids(df, seed):
        encoded = encode_pieces(df, model_path, seed=seed).collect()
        return {row.doc_id: tuple(row.piece_ids) for row in encoded}

    baseline = sample_piece_ids(docs.coalesce(1), seed=0)
    assert sample_piece_ids(docs.repartition(2), seed=0) == baseline
    assert (
        len({*baseline.values(), *sample_piece_ids(docs.coalesce(1), seed=1).values()})
        == 8
    )


def test_decode_skips_control_tokens_and_replaces_invalid_ids_and_bytes(
    spark, model_path, library
):
    id_sequences = [
        [1, *library.encode("a b"), 2],
        [None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = decode_pieces(
        create_df(enumerate(id_sequences), "doc_id int, piece_ids array<int>"),
        model_path,
    )
    assert row_multiset(decoded) == row_multiset(
        [(0, "a b"), (1, "\ufffd" * 3), (2, "\ufffd")]
    )
