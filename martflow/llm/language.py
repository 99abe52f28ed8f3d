"""Language identification with a byte-level bidirectional GRU.

Each text is processed in full, in overlapping windows that give every byte context on both sides.
Document probabilities are mean-pooled over bytes. Windows are batched across documents, so a long
text costs no more per byte than a short one. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import flatten_to_bytes, ranges, split_text_batches
from martflow.llm.byte_gru import PADDING, ByteGRU
from martflow.llm.corpus import limit_arrow_batch_size, sample_per_class
from martflow.llm.expressions import text_or_empty
from martflow.llm.optimizer import Adam

UNDETERMINED = "und"

# Bytes labelled per window, and the context margin read on each side of them.
_LABELLED_BYTES, _MARGIN_BYTES = 128, 16
_WINDOW_BYTES = _LABELLED_BYTES + 2 * _MARGIN_BYTES
_EXCERPT_BYTES = 2048
_BATCH_BYTES = 8 << 20
_WINDOWS_PER_CHUNK = 1024
_TRAINING_WINDOWS = 64
_LEARNING_RATE = 0.05


class LanguageModel(NamedTuple):
    """A network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteGRU


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns using backpropagation through time.

    Args:
        max_documents: Maximum training sample size, split equally across languages. Each sampled
            document contributes 2 KiB from a hash-based offset, or its full text if shorter.
        hidden_size: Hidden state size per direction. Increase it for more languages.
        steps: Number of gradient steps, each on 64 random windows from the sample.

    Rows without a language or text are dropped, and duplicate rows count once. If no rows remain,
    the model predicts ``und`` for every text.
    """
    nonempty_docs = labelled_docs.filter("text != ''").select(
        "lang", F.col("text").cast("binary")
    )
    max_offset = F.greatest(F.length("text") - _EXCERPT_BYTES, F.lit(0))
    start = (F.pmod(F.hash("text", F.lit(seed)), max_offset + 1) + 1).cast("int")
    excerpts = nonempty_docs.select(
        "lang", F.substring("text", start, _EXCERPT_BYTES).alias("excerpt")
    )
    sample = sample_per_class(excerpts, "lang", max_documents, seed).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])

    rng = np.random.default_rng(seed)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    network = ByteGRU.initial(hidden_size, max(len(labels.dictionary), 1), rng)
    if len(sample):
        texts = sample["excerpt"].combine_chunks()
        _train(network, texts, labels.indices.to_numpy(), steps, rng)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, spans: bool = False
) -> DataFrame:
    """Predict the language of every text.

    Returns:
        One row per input row: ``doc_id``, ``lang_pred`` and ``score``, its pooled probability.
        With ``spans``, also the single-language byte ranges: ``start``, ``end`` and ``lang``.

    Null texts and texts without letters get ``und``, score 0 and no spans. Ties go to the first
    language in code point order. Null ids and duplicate rows are processed normally. Other
    columns are ignored, and empty input returns no rows.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            predictions = _predict_languages(batch["text"], model, spans)
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = "doc_id long, lang_pred string, score double"
    if spans:
        schema += ", spans array<struct<start: long, end: long, lang: string>>"
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return limit_arrow_batch_size(texts).mapInArrow(predict_batches, schema)


def _extract_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return byte windows shaped ``[step, window]``, padding positions outside each row's text."""
    positions = starts + np.arange(width)[:, None]
    is_text = (positions >= offsets[rows]) & (positions < offsets[rows + 1])
    return np.where(is_text, data.take(positions, mode="clip"), np.int16(PADDING))


def _train(
    network: ByteGRU,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit ``network`` with class-balanced sampling. ``texts`` must be sorted by label."""
    data, offsets = flatten_to_bytes(texts)
    _, class_starts, class_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    optimizer = Adam(network)
    for step in range(steps):
        # Narrow windows train for short texts; full windows train for stability on long texts.
        width = _WINDOW_BYTES >> step % 4
        classes = rng.integers(len(class_sizes), size=_TRAINING_WINDOWS)
        rows = class_starts[classes] + rng.integers(class_sizes[classes])
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - width), endpoint=True
        )
        _, gradients = network.gradient(
            _extract_windows(data, offsets, rows, starts, width), classes
        )
        norm = max(1.0, sum(float(np.sum(grad * grad)) for grad in gradients) ** 0.5)
        optimizer.step(
            [grad / norm for grad in gradients], _LEARNING_RATE * (1 - step / steps)
        )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, spans: bool
) -> dict[str, pa.Array]:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    data, offsets = flatten_to_bytes(pc.if_else(is_classifiable, texts, ""))
    lengths = np.diff(offsets)
    n_windows = -(-lengths // _LABELLED_BYTES)
    doc_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[doc_indices] + _LABELLED_BYTES * ranges(
        np.zeros_like(n_windows), n_windows
    )

    prob_sums = np.zeros((len(texts), len(model.network.bias)))
    byte_labels = np.zeros(len(data) if spans else 0, np.int16)
    for chunk_start in range(0, len(doc_indices), _WINDOWS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_CHUNK)
        windows = _extract_windows(
            data,
            offsets,
            doc_indices[chunk],
            starts[chunk] - _MARGIN_BYTES,
            _WINDOW_BYTES,
        )
        probabilities = model.network.probabilities(windows)[
            _MARGIN_BYTES:-_MARGIN_BYTES
        ]
        is_text = windows[_MARGIN_BYTES:-_MARGIN_BYTES] != PADDING
        np.add.at(
            prob_sums,
            doc_indices[chunk],
            (probabilities * is_text[:, None]).sum(axis=0).T,
        )
        if spans:
            predictions = probabilities.argmax(axis=1).T[is_text.T]
            byte_labels[
                starts[chunk_start] : starts[chunk_start] + len(predictions)
            ] = predictions

    languages = pa.array([*model.languages, UNDETERMINED])
    result = {
        "lang_pred": languages.take(
            np.where(lengths > 0, prob_sums.argmax(axis=1), len(languages) - 1)
        ),
        "score": pa.array(
            np.minimum(prob_sums.max(axis=1) / np.maximum(lengths, 1), 1)
        ),
    }
    return (
        result | {"spans": _language_spans(byte_labels, offsets, languages)}
        if spans
        else result
    )


def _language_spans(
    byte_labels: np.ndarray, offsets: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Return each text's spans of consecutive bytes with the same label."""
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(byte_labels)) + 1)
    span_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    fields = [
        boundaries[:-1] - text_starts,
        boundaries[1:] - text_starts,
        languages.take(byte_labels[boundaries[:-1]]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
