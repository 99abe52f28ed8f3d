"""SCD Type 2 snapshots: each row version is valid from one extract until the next that differs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import time_literal
from martflow.operators.ordered import with_running_values, split_by_group_size
from martflow.operators.rows import literal_rows, union_all
from martflow.operators.skew import GroupSizes, estimate_group_sizes
from martflow.sources.tables import Table

logger = logging.getLogger(__name__)

_MICROSECOND = timedelta(microseconds=1)


def find_version_starts(
    extracts: DataFrame, keys: Sequence[str], tracked: Sequence[str], time: str
) -> DataFrame:
    """Turn full extracts into rows of ``keys``, ``valid_from`` and ``tracked``, one per version.

    A version starts whenever the tracked values differ from the key's previous extract, using a
    null-safe comparison. A key missing from an extract is treated as unchanged. If an extract has
    duplicate keys, the greatest tracked values are used.
    """
    return _version_starts_with_sizes(extracts, keys, tracked, time)[0]


def versions(
    extracts: DataFrame, keys: Sequence[str], tracked: Sequence[str], time: str
) -> DataFrame:
    """Return :func:`find_version_starts` with an exclusive ``valid_to``, null on open versions."""
    starts, sizes = _version_starts_with_sizes(extracts, keys, tracked, time)
    return with_running_values(
        starts,
        keys,
        [F.desc("valid_from")],
        previous={"valid_to": F.col("valid_from")},
        sized_by=sizes,
    ).select(*keys, "valid_from", "valid_to", *tracked)


def _version_starts_with_sizes(
    extracts: DataFrame, keys: Sequence[str], tracked: Sequence[str], time: str
) -> tuple[DataFrame, GroupSizes]:
    """Return the version starts, plus the group sizes that let later steps reuse their shuffle."""
    valid_extracts = extracts.dropna(subset=list(keys))
    sizes = estimate_group_sizes(valid_extracts, keys)
    states = valid_extracts.withColumn("valid_from", F.col(time))
    deduplicated = union_all(
        part.groupBy(*keys, "valid_from").agg(F.max(F.struct(*tracked)).alias("_state"))
        for part in split_by_group_size(states, keys, sizes)
    )
    with_previous = with_running_values(
        deduplicated,
        keys,
        ["valid_from"],
        previous={"_before": F.col("_state")},
        sized_by=sizes,
    )
    starts = with_previous.filter("_state IS DISTINCT FROM _before")
    return starts.select(*keys, "valid_from", "_state.*"), sizes


def update_snapshot(
    location: str,
    extracts: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    time: str,
) -> DataFrame:
    """Merge new extracts into the snapshot at ``location`` and return its full history.

    All new extracts are merged in one pass, and only the versions they close or open are upserted.
    The latest extract time is stored as the write's batch number and acts as a watermark: later
    runs ignore extracts up to it, and log a warning if late rows have arrived for those extracts.
    """
    schema_df = extracts.selectExpr(
        *keys, f"{time} AS valid_from", f"{time} AS valid_to", *tracked
    )
    table = Table(
        extracts.sparkSession, location, schema_df.schema, keys=[*keys, "valid_from"]
    )
    watermark = time_literal(datetime.min + (table.last_batch() or 0) * _MICROSECOND)
    new_extracts = extracts.filter(F.col(time) > watermark).select(
        *keys, time, *tracked
    )
    is_old = F.col(time) <= watermark
    new_watermark, old_count, total_count = extracts.agg(
        F.max(F.when(~is_old, F.col(time))), F.count_if(is_old), F.count(time)
    ).first()
    count_table = Table(
        extracts.sparkSession, f"{location}/_tally", "extract_rows bigint"
    )
    if count_table.exists() and count_table.last_batch() == table.last_batch():
        if (late_count := old_count - count_table.read().first()[0]) > 0:
            logger.warning(
                "%s ignores %d late rows of extracts merged before",
                location,
                late_count,
            )
    if new_watermark is not None:
        open_versions = table.read().filter("valid_to IS NULL").drop("valid_to")
        merged = versions(new_extracts.union(open_versions), keys, tracked, time)
        changed = merged.filter(
            F.isnotnull("valid_to") | (F.col("valid_from") > watermark)
        )
        table.upsert(changed, batch=(new_watermark - datetime.min) // _MICROSECOND)
        count_df = literal_rows(
            table.spark, [{"extract_rows": total_count}], count_table.schema
        )
        count_table.replace(count_df, table.last_batch())
    return table.read()
