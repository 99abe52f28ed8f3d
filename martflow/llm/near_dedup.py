"""Near-duplicate removal with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` exactly if some value lies within half of ``r``
of both. Each distinct fingerprint therefore emits all its variants within half the radius (2,081
for a radius of 4), and fingerprints with a common variant become candidate pairs.

Variants are partitioned by their *XOR fold*, which XORs their bits into a shorter bucket key.
Folding is linear, so a small lookup table gives the variants of a fingerprint that share a fold.
Each such group is shuffled as one row and expanded afterwards, which saves most of the shuffle
without changing any collision. Fingerprints that collide on a variant are linked to the one nearest
to it instead of pairwise: this gives the same connected components with one edge per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import ranges
from martflow.llm.components import connected_components
from martflow.llm.corpus import (
    DOCUMENT_KEY,
    apply_copy_counts,
    limit_arrow_batch_size,
    text_key,
)
from martflow.llm.expressions import hamming_distance, text_or_empty
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.session import checkpoint

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_MIN_FOLD_BITS = 10


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_variants: int = 1 << 21,
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Args:
        max_bucket_variants: Maximum number of variants a task holds in memory at once.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``fingerprint`` (bigint, see
        :func:`shingle_simhash`), ``component_id`` (the cluster's smallest id) and ``kept``, which
        marks the cluster's representative document.

    Null texts and texts without words have fingerprint 0 and are clustered like any other. A null
    id represents a cluster only if all its ids are null; ties on id are broken by the text hash.
    Duplicate rows get identical results. Other columns are ignored; empty input returns no rows.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    fingerprints = checkpoint(_compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    deduplicated = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(
        deduplicated.select("fingerprint"), max_distance, max_bucket_variants
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    roots = broadcast_if_small(roots, roots.count())

    def add_component_root(df: DataFrame) -> DataFrame:
        joined = skew_join(df, roots, ["fingerprint"], "left")
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    representatives = (
        add_component_root(deduplicated)
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    return skew_join(
        add_component_root(fingerprints), representatives, ["root"]
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row of ``docs`` per cluster from :func:`find_near_duplicates`."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return apply_copy_counts(docs, clusters, F.bool_or("kept").cast("int"))


def shingle_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text, with ASCII letters lowercased.

    Each shingle of ``shingle_words`` consecutive words is joined by spaces and hashed with XXH64; a
    shorter text is a single shingle. A bit is set if it is set in more than half of the hashes.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(spaces) - 1)
    starts, ends = spaces[:-width], spaces[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for chunk_start in range(0, len(starts), _SHINGLES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_CHUNK)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = b"".join(
            [digest(normalized[start:end], _HASH_SEED) for start, end in bounds]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_variants: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all fingerprints within ``max_distance``.

    A pair may be connected transitively. The ``fingerprint`` column must not contain duplicates.
    """
    radius = (max_distance + 1) // 2
    ball_size = sum(comb(64, flips) for flips in range(radius + 1))
    if ball_size > max_bucket_variants:
        raise ValueError(
            f"One fingerprint has {ball_size} variants, more than a bucket may hold"
        )
    fold_bits = _choose_fold_bits(fingerprints, max_bucket_variants // ball_size)
    ball = _HammingBall(radius, fold_bits)

    shifts = F.from_json(F.lit(str(ball.shifts.tolist())), "array<bigint>")
    folded = fingerprints.select(
        "fingerprint", _xor_fold(F.col("fingerprint"), fold_bits).alias("home")
    )
    variant_groups = folded.select(
        "*", F.posexplode(shifts).alias("bundle", "shift")
    ).selectExpr("home ^ shift AS bucket", "fingerprint", "bundle")
    buckets = variant_groups.groupBy("bucket")
    candidate_pairs = buckets.applyInArrow(
        lambda bucket: ball.collide(bucket), "a long, b long"
    )
    return candidate_pairs.filter(
        hamming_distance(F.col("a"), F.col("b")) <= max_distance
    ).distinct()


class _HammingBall:
    """All bit masks that flip at most ``radius`` bits, grouped by their XOR fold."""

    def __init__(self, radius: int, fold_bits: int):
        flip_positions = [
            bits
            for flips in range(radius + 1)
            for bits in combinations(range(64), flips)
        ]
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in flip_positions], np.uint64
        )
        folds = np.bitwise_xor.reduce(
            [masks >> shift for shift in range(0, 64, fold_bits)]
        )
        folds = (folds & ((1 << fold_bits) - 1)).view(np.int64)
        order = np.argsort(folds, kind="stable")
        self.masks = masks[order]
        self.shifts, self.starts, self.sizes = np.unique(
            folds[order], return_index=True, return_counts=True
        )

    def collide(self, bucket: pa.Table) -> pa.Table:
        """Expand a bucket's variants and pair each variant's fingerprints with its nearest one."""
        group_ids = bucket["bundle"].to_numpy()
        fingerprints = np.repeat(
            bucket["fingerprint"].to_numpy().view(np.uint64), self.sizes[group_ids]
        )
        variants = (
            fingerprints
            ^ self.masks[ranges(self.starts[group_ids], self.sizes[group_ids])]
        )

        sorted_variants = np.sort(variants)
        duplicates = pa.array(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        collision_idx = pc.indices_nonzero(pc.is_in(variants, duplicates)).to_numpy()
        fingerprints = fingerprints[collision_idx]
        variants = variants[collision_idx]

        order = np.lexsort(
            (fingerprints, np.bitwise_count(fingerprints ^ variants), variants)
        )
        fingerprints = fingerprints[order].view(np.int64)
        _, nearest_idx, counts = np.unique(
            variants[order], return_index=True, return_counts=True
        )
        nearest = np.repeat(fingerprints[nearest_idx], counts)
        pairs = pa.table(
            {
                "a": np.maximum(nearest, fingerprints),
                "b": np.minimum(nearest, fingerprints),
            }
        )
        return (
            pairs.filter(nearest != fingerprints)
            .group_by(["a", "b"], use_threads=False)
            .aggregate([])
        )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                shingle_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            keys = batch.drop_columns("text")
            yield keys.append_column("fingerprint", pa.array(fingerprints, pa.int64()))

    text = text_or_empty().cast("binary").alias("text")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), text_key(), text)
    schema = "doc_id long, text_key long, fingerprint long"
    return limit_arrow_batch_size(keyed_docs).mapInArrow(fingerprint_batches, schema)


def _xor_fold(value: Column, bits: int) -> Column:
    shifted = (F.shiftrightunsigned(value, shift) for shift in range(0, 64, bits))
    mask = F.shiftrightunsigned(F.lit(-1).cast("long"), 64 - bits)
    return reduce(lambda left, right: left.bitwiseXOR(right), shifted).bitwiseAND(mask)


def _choose_fold_bits(fingerprints: DataFrame, max_per_fold: int) -> int:
    """Increase the fold width until at most ``max_per_fold`` fingerprints share an XOR fold.

    Each bit mask maps only one fold to a given bucket, so this bounds every bucket's size, even if
    the fingerprints are skewed. At 64 bits, each variant has its own bucket.
    """
    bits = _MIN_FOLD_BITS
    while bits < 64:
        fold_counts = fingerprints.groupBy(
            _xor_fold(F.col("fingerprint"), bits)
        ).count()
        max_count = fold_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= max_per_fold:
            return bits
        bits += (max_count // max_per_fold).bit_length()
    return 64
