"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is reduced to runs: arrays sorted by SHA-256, with one entry per distinct
text. Each round of a binomial tree merges the runs of a group of partitions into the group's first
partition, keeping the preferred id for each text. To guard against collisions, entries with equal
digests are merged only if their lengths and an independent second hash also match.

Digests are range-partitioned with one tree per range, so the last round is as parallel as the
first. A run holds a few hundred entries, regardless of corpus size or duplicate group size.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import DOCUMENT_KEY, apply_copy_counts, text_key
from martflow.llm.expressions import ascii_lower, map_runs, text_or_empty
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.session import checkpoint

KeepPolicy = Literal["smallest", "largest"]

# Additional partitions share these leaves, which bounds the depth of the merge tree.
_MAX_LEAVES = 64
_CONTENT_KEY = ("digest", "n_bytes", "witness")


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    *,
    compare_texts: bool = True,
    fan_in: int = 4,
    run_entries: int = 256,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Args:
        keep: Which id to keep in each duplicate group.
        compare_texts: Verify each group by comparing its texts byte for byte, and raise if any
            differ. If disabled, the texts are read once and never shuffled.
        fan_in: The number of runs merged into one per round.
        run_entries: The average number of documents in a digest range.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``keep_id``, ``group_size``, ``kept`` and
        ``text_sha256``, the digest of the lowercased text.

    Null text is treated as empty. A null id is kept only if its group has no other id. Duplicate
    rows each count towards ``group_size``; all rows in a group with the selected id are marked
    ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or run_entries < 1:
        raise ValueError(
            "keep must be smallest or largest, fan_in above 1 and run_entries above 0"
        )
    digests = checkpoint(_compute_digests(docs))
    num_rows, max_leaf = digests.selectExpr(
        "count(*)", "coalesce(max(leaf), 0)"
    ).first()

    runs = _build_leaf_runs(
        digests, _id_sort_key(F.col("doc_id"), keep), num_rows // run_entries + 1
    )
    stride = 1
    while stride <= max_leaf:
        stride *= fan_in
        runs = _merge_round(runs, stride)
    groups = runs.select(F.inline("run")).select(
        "content.*", _id_sort_key(F.col("rank"), keep).alias("keep_id"), "group_size"
    )

    result_df = skew_join(digests, groups, _CONTENT_KEY).select(
        *DOCUMENT_KEY,
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    if compare_texts:
        result_df = checkpoint(result_df)
        _check_hash_collisions(docs, result_df.filter("group_size > 1"))
    return result_df


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", *, compare_texts: bool = True
) -> DataFrame:
    """Return exactly one unchanged row of ``docs`` per :func:`find_exact_duplicates` group."""
    matches = find_exact_duplicates(docs, keep, compare_texts=compare_texts)
    # Rows that share the selected id may still differ in case; break ties by smallest text_key.
    candidates = matches.filter("kept AND group_size > 1").groupBy("text_sha256")
    ties = candidates.agg(
        F.min("text_key").alias("first"), F.max("text_key").alias("last")
    )
    decisions = skew_join(
        matches, ties.filter("first != last"), ["text_sha256"], "left"
    )
    return apply_copy_counts(
        docs, decisions, F.expr("int(any(kept AND text_key = nvl(first, text_key)))")
    )


def _id_sort_key(doc_id: Column, keep: KeepPolicy) -> Column:
    """Return a key that sorts the preferred id first. The mapping is its own inverse."""
    return doc_id if keep == "smallest" else F.bitwise_not(doc_id)


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        "doc_id", text_key(), ascii_lower(text_or_empty()).alias("folded")
    )
    return normalized.select(
        *DOCUMENT_KEY,
        F.unhex(F.sha2("folded", 256)).alias("digest"),
        F.octet_length("folded").alias("n_bytes"),
        F.xxhash64("folded").alias("witness"),
        (F.spark_partition_id() % _MAX_LEAVES).alias("leaf"),
    )


def _build_leaf_runs(digests: DataFrame, rank: Column, num_ranges: int) -> DataFrame:
    """Build a sorted ``run`` per digest range and ``holder``, deduplicating before the shuffle."""
    deduped = digests.groupBy(F.col("leaf").alias("holder"), *_CONTENT_KEY).agg(
        F.min(rank).alias("rank"), F.count("*").alias("group_size")
    )
    leading_bits = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
    digest_range = F.floor(leading_bits / (1 << 48) * num_ranges).alias("digest_range")
    entry = F.struct(F.struct(*_CONTENT_KEY).alias("content"), "rank", "group_size")
    return deduped.groupBy(digest_range, "holder").agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge runs by digest range and ``holder``, rounded down to a multiple of ``stride``."""

    def merge_duplicates(entries: Column, start: Column, end: Column) -> Column:
        duplicates = F.transform(F.sequence(start, end - 1), lambda i: entries[i])
        size = F.aggregate(
            duplicates["group_size"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.struct(
            entries[start]["content"].alias("content"),
            F.array_min(duplicates["rank"]).alias("rank"),
            size.alias("group_size"),
        )

    parent = (F.col("holder") - F.col("holder") % stride).alias("holder")
    # Spark sorts structs with a natural merge sort, which detects and merges the presorted runs.
    merged = F.sort_array(F.flatten(F.collect_list("run")))
    run = map_runs(merged, merge_duplicates, key=lambda entry: entry["content"])
    return runs.groupBy("digest_range", parent).agg(run.alias("run"))


def _check_hash_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise if different texts share a digest. Each task shuffles a text once, not per copy."""
    duplicate_keys = broadcast_if_small(
        duplicates.select(*DOCUMENT_KEY).distinct(), duplicates.count()
    )
    keyed_docs = docs.select("doc_id", text_key(), "text")
    texts = skew_join(
        keyed_docs, duplicate_keys, DOCUMENT_KEY, "left_semi", match_nulls=True
    )
    distinct_texts = texts.select(
        ascii_lower(text_or_empty()).alias("folded")
    ).distinct()
    num_collisions = (
        distinct_texts.groupBy(F.sha2("folded", 256))
        .count()
        .filter("count > 1")
        .count()
    )
    if num_collisions:
        raise RuntimeError(
            f"{num_collisions} digests each stand for several different texts"
        )
