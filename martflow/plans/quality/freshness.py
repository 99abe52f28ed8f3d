"""Source freshness checks and detection of historical load gaps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.times import to_whole_seconds, seconds_between, time_literal
from martflow.operators.rows import union_all
from martflow.sources.catalog import Source

SourceReader = Callable[[Source], DataFrame]


def freshness(
    read_source: SourceReader, sources: Sequence[Source], checked_at: datetime
) -> DataFrame:
    """Return the age and status of the latest load for each source with a freshness rule.

    A source that has never been loaded gets the status ``error``.
    """
    latest_loads = union_all(
        read_source(source).agg(
            *_freshness_rule_columns(source),
            F.max(source.loaded_at).alias("max_loaded_at"),
        )
        for source in sources
        if source.freshness
    )
    age = seconds_between(F.col("max_loaded_at"), time_literal(checked_at))
    return latest_loads.select(
        "source_table",
        "max_loaded_at",
        age.alias("age_seconds"),
        _freshness_status(age),
    )


def find_freshness_gaps(
    read_source: SourceReader, sources: Sequence[Source]
) -> DataFrame:
    """Return the gaps between consecutive loads that exceed the source's freshness thresholds.

    Loads are grouped into time buckets as wide as the warning threshold. A reportable gap cannot
    fit inside a bucket, so only each bucket's first and last load matter. The window function
    therefore processes only a few rows per day, regardless of load volume.
    """
    buckets = union_all(
        _aggregate_load_buckets(read_source(source), source)
        for source in sources
        if source.freshness
    )
    previous_load = F.lag("last_load").over(
        Window.partitionBy("source_table").orderBy("slot")
    )
    gap_seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    return (
        buckets.withColumns(
            {"gap_start": previous_load, "gap_end": F.col("first_load")}
        )
        .filter(gap_seconds > F.col("warn_after"))
        .withColumn("gap_seconds", gap_seconds)
        .select(
            "source_table",
            "gap_start",
            "gap_end",
            "gap_seconds",
            _freshness_status(gap_seconds),
        )
    )


def _freshness_rule_columns(source: Source) -> list[Column]:
    return [
        F.lit(source.table).alias("source_table"),
        F.lit(source.freshness.warn_after.total_seconds()).alias("warn_after"),
        F.lit(source.freshness.error_after.total_seconds()).alias("error_after"),
    ]


def _freshness_status(elapsed_seconds: Column) -> Column:
    return (
        F.when(elapsed_seconds <= F.col("warn_after"), "pass")
        .when(elapsed_seconds <= F.col("error_after"), "warn")
        .otherwise("error")
        .alias("status")
    )


def _aggregate_load_buckets(df: DataFrame, source: Source) -> DataFrame:
    bucket_seconds = max(1, int(source.freshness.warn_after.total_seconds()))
    bucket = F.floor(to_whole_seconds(F.col(source.loaded_at)) / bucket_seconds)
    return df.groupBy(bucket.alias("slot")).agg(
        *_freshness_rule_columns(source),
        F.min(source.loaded_at).alias("first_load"),
        F.max(source.loaded_at).alias("last_load"),
    )
