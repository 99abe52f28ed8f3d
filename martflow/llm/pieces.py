"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Subword regularization exposes a model to many segmentations of the same word (Kudo, 2018). Sampling
is seeded by the row's id, so results are deterministic across reruns, repartitioning and task
retries. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import list_lengths, slice_by_size, split_text_batches
from martflow.llm.corpus import limit_arrow_batch_size
from martflow.llm.piece_lattice import PieceSampler, Vocabulary

_BATCH_BYTES = 1 << 20
_BATCH_PIECES = 1 << 20


def encode_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each text by sampling one of the segmentations that the model's vocabulary allows.

    Texts are not normalized. Byte fallback is used for out-of-vocabulary characters and for U+2581,
    which SentencePiece would otherwise turn into a space.

    Args:
        model_path: Path to a SentencePiece model with byte fallback.
        alpha: At 0 all segmentations are equally likely; large values favour the most probable.
        seed: Random seed, combined with ``doc_id``. Change it to resample, e.g. for another epoch.

    Returns:
        One row per input row: ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``, which is
        true if decoding the ids reproduced the text.

    A null text yields null ids and an empty text an empty list; both have 0 pieces and are
    lossless. Invalid UTF-8 is replaced with U+FFFD. A null id is a valid seed, and duplicate rows
    get identical pieces. Other columns are ignored; empty input returns no rows.
    """
    if not 0 <= alpha < float("inf"):
        raise ValueError("alpha must be finite and not negative")
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in split_text_batches(batches, _BATCH_BYTES):
            sampler = sampler or PieceSampler(vocabulary, alpha)
            ids = sampler.sample(batch["text"], batch["seed"].to_numpy())
            is_lossless = pc.equal(
                vocabulary.decode(ids), batch["text"].cast(pa.large_binary())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": ids,
                    "n_pieces": list_lengths(ids),
                    "lossless": is_lossless.fill_null(True),
                }
            )

    doc_id = F.col("doc_id").cast("long")
    seeded_docs = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed), doc_id).alias("seed"),
        F.make_valid_utf8("text").alias("text"),
    )
    return limit_arrow_batch_size(seeded_docs).mapInArrow(
        encode_batches,
        "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean",
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` back to text, returning ``doc_id`` and ``text`` for each input row.

    A null list yields a null text. Control ids are skipped; null ids, unknown ids and invalid UTF-8
    become U+FFFD. Other columns are ignored; empty input returns no rows.
    """
    vocabulary = Vocabulary(Path(model_path).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(list_lengths(batch["piece_ids"]), _BATCH_PIECES):
                texts = vocabulary.decode(batch["piece_ids"][chunk]).cast(pa.binary())
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": texts})

    id_lists = encoded.select(
        F.col("doc_id").cast("long"), F.col("piece_ids").cast("array<int>")
    )
    decoded = limit_arrow_batch_size(id_lists).mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
