"""Source mixing to target weights by systematic sampling, using only DataFrame operations.

A source's target determines the expected number of copies of each of its documents. A prefix sum of
these, shifted by one random offset per source, assigns each document an interval. A document is
emitted once for every integer in its interval. Because documents are sorted by size, a source
misses its target by at most the size of its largest document, regardless of document count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.corpus import DOCUMENT_KEY, apply_copy_counts, text_key
from martflow.llm.expressions import WORD, text_or_empty
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.ordered import with_global_row_number
from martflow.operators.rows import sort_into_range_partitions
from martflow.session import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal addition is exact, so prefix sums do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**12


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in the mix. ``docs`` must have a ``source`` column.

    Args:
        weights: A mapping from source to weight, where unlisted sources get 0; or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        budget: Target word count of the mix, as a multiple of the word count of ``docs``.
        max_epochs: Cap on each source's target, as a multiple of its size. The excess is
            redistributed among the other sources by weight.

    Returns:
        One row per input row: ``doc_id``, ``text_key``, ``source``, ``size`` (words),
        ``source_size``, ``target`` (per source, in words) and ``copies``.

    Null sources and ids are treated as regular values. A null or empty text has size 0, and a
    source without words gets no copies. Duplicate rows are counted and sampled separately. Ties in
    size are broken by a seeded hash, so results are deterministic. Other columns are ignored, and
    empty input returns no rows.
    """
    if budget < 0 or not 0 < max_epochs < 10**6:
        raise ValueError(
            "budget must not be negative, and max_epochs must lie between 0 and 10^6"
        )
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    doc_sizes = checkpoint(docs.select("doc_id", text_key(), "source", size))
    sources = _assign_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    source_count, total_words = sources.selectExpr(
        "count(*)", "coalesce(sum(source_size), 0)"
    ).first()
    targets = broadcast_if_small(
        _allocate_budget(sources, budget * total_words, max_epochs), source_count
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    expected_copies = skew_join(
        doc_sizes, targets, ["source"], match_nulls=True
    ).withColumns(
        {"expected": sampling_rate, "tie_break": F.xxhash64(F.lit(seed), *DOCUMENT_KEY)}
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    interval_end = F.col("prefix_sum") + offset.cast(_COPIES_TYPE)
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    return _with_prefix_sums(
        expected_copies, ["size", "tie_break", *DOCUMENT_KEY]
    ).select(
        *DOCUMENT_KEY, "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, repeated by the copy counts from :func:`plan_mix`."""
    plan = plan_mix(docs, weights, budget, max_epochs, seed)
    return apply_copy_counts(docs, plan, F.sum("copies"), also_by=["source"])


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column to ``sources`` and materialize the result."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        names = F.lit(list(weights)).cast("array<string>")
        mapped_weight = F.get(
            weight_array, (F.array_position(names, F.col("source")) - 1).cast("int")
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(mapped_weight)
        return checkpoint(sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))))
    numbered = with_global_row_number(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", F.get(weight_array, weight_index))


def _allocate_budget(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``word_budget`` by weight, redistributing the excess from capped sources."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the ``prefix_sum`` of ``expected`` within each source, which may span many partitions.

    Rows are range-partitioned and sorted. Each partition's running sum is offset by the source's
    total from earlier partitions. Range bounds are sampled, so the partitions are checkpointed
    first to keep them stable.
    """
    partitioned = sort_into_range_partitions(df, ["source", *order_by]).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    source_window = Window.partitionBy("source").orderBy("part")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(
        F.sum("total").over(preceding_window).cast("decimal(30, 12)"), F.lit(0)
    )
    partition_totals = partitioned.groupBy("source", "part").agg(
        F.sum("expected").alias("total")
    )
    partition_offsets = partition_totals.select(
        "source", "part", offset.alias("carried")
    )

    local_window = Window.partitionBy("source", "part").orderBy(*order_by)
    running_sum = F.sum("expected").over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = skew_join(
        partitioned, partition_offsets, ["source", "part"], match_nulls=True
    )
    return joined.withColumn("prefix_sum", F.col("carried") + running_sum)
