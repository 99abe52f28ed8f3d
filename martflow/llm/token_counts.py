"""Exact token counting that tokenizes each distinct pre-token once, without building id lists.

A tokenizer first splits text into pre-tokens, then tokenizes each one independently. A document's
token count is therefore the sum of ``frequency * pieces`` over its distinct pre-tokens.

Frequencies are joined to piece counts in two stages. A bounded table of common pre-tokens is
broadcast for a map-side join, which keeps the hot keys and most rows out of the shuffle. The
remaining pre-tokens are deduplicated, tokenized and matched with a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import lengths_to_offsets, split_text_batches
from martflow.llm.corpus import limit_arrow_batch_size
from martflow.llm.expressions import text_or_empty
from martflow.llm.pre_tokens import FrequencyCounter, TokenizerFile
from martflow.operators.joins import skew_join
from martflow.session import resolve_output_dir

_BATCH_BYTES = 3 << 20
_MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_common: int = 300_000,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Count the tokens in each document, excluding added BOS and EOS tokens.

    Args:
        tokenizer_path: Path to a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``.
        max_common: Maximum number of pre-tokens to broadcast, each at most 32 bytes long.
        sample_documents: Approximate number of documents sampled to find common pre-tokens. Like
            ``max_common``, it only shifts work between the two joins and does not affect counts.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null and empty texts have 0 tokens. Special tokens in the text follow the tokenizer library's
    default behavior. Null ids and duplicate rows are counted normally. Other columns are ignored,
    and empty input returns no rows.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    fraction = min(1.0, sample_documents / max(docs.count(), 1))
    common_lookup = _common_pre_tokens(
        texts.sample(fraction, seed=0), tokenizer, max_common
    )

    # Writing to Parquet keeps the row ids stable and allows column pruning in the reads below.
    staging_dir = resolve_output_dir(docs.sparkSession, None)
    partial_counts = _join_common(texts, tokenizer, common_lookup)
    numbered_df = partial_counts.withColumn("row", F.monotonically_increasing_id())
    numbered_df.write.parquet(staging_dir, compression="zstd")
    staged_df = docs.sparkSession.read.parquet(staging_dir)

    rare_df = staged_df.select("row", F.inline("rare"))
    piece_counts = _with_piece_counts(rare_df.select("pre_token").distinct(), tokenizer)
    rare_counts = (
        skew_join(rare_df, piece_counts, ["pre_token"])
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    return staged_df.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _with_piece_counts(pre_tokens: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add a ``pieces`` column with the number of subword tokens in each ``pre_token``."""

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_pieces = tokenizer.open().count_pieces
        for batch in batches:
            piece_counts = map(count_pieces, batch["pre_token"].to_pylist())
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    return pre_tokens.mapInArrow(add_piece_counts, "pre_token string, pieces long")


def _common_pre_tokens(
    sample_df: DataFrame, tokenizer: TokenizerFile, limit: int
) -> pa.Table:
    """Return the top ``limit`` short pre-tokens by document frequency, with their piece counts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = FrequencyCounter(tokenizer.open())
        for batch in split_text_batches(batches, _BATCH_BYTES):
            freqs = counter.count(batch["text"])
            doc_counts = np.bincount(freqs.code, minlength=len(freqs.pre_tokens))
            yield pa.record_batch(
                {"pre_token": freqs.pre_tokens, "documents": doc_counts}
            )

    counts = sample_df.select("text").mapInArrow(
        count_doc_freqs, "pre_token string, documents long"
    )
    short_df = counts.filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
    doc_freqs = short_df.groupBy("pre_token").agg(F.sum("documents").alias("documents"))
    top_df = (
        doc_freqs.orderBy(F.desc("documents"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )
    return _with_piece_counts(top_df, tokenizer).toArrow()


def _join_common(
    texts: DataFrame, tokenizer: TokenizerFile, common_lookup: pa.Table
) -> DataFrame:
    """Count each document's tokens from common pre-tokens, and list ``rare`` ones with frequencies."""
    lookup_bc = texts.sparkSession.sparkContext.broadcast(common_lookup)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = FrequencyCounter(tokenizer.open())
        for batch in split_text_batches(batches, _BATCH_BYTES):
            freqs = counter.count(batch["text"])
            lookup_idx = pc.index_in(freqs.pre_tokens, lookup_bc.value["pre_token"])
            pieces = (
                lookup_bc.value["pieces"]
                .take(lookup_idx)
                .fill_null(-1)
                .to_numpy()[freqs.code]
            )
            token_counts = np.bincount(
                freqs.document, freqs.frequency * pieces.clip(0), len(batch)
            )

            rare_idx = np.flatnonzero(pieces < 0)
            entries = pa.StructArray.from_arrays(
                [
                    freqs.pre_tokens.take(freqs.code[rare_idx]),
                    freqs.frequency[rare_idx],
                ],
                ["pre_token", "frequency"],
            )
            offsets = lengths_to_offsets(
                np.bincount(freqs.document[rare_idx], minlength=len(batch))
            )
            yield (
                batch.drop_columns("text")
                .append_column("common_tokens", pa.array(token_counts.astype(np.int64)))
                .append_column(
                    "rare", pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
                )
            )

    rare_field = "rare array<struct<pre_token: string, frequency: long>>"
    return texts.mapInArrow(
        join_batches, f"doc_id long, n_bytes long, common_tokens long, {rare_field}"
    )
