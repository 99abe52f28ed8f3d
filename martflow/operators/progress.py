"""Watermark tracking to find the source rows an incremental table has not processed yet.

Each write records a watermark per source: the latest applied load time and the row count up to
that time. The next run resumes after the watermark, whichever batch it falls into. Late rows behind
the watermark cannot be distinguished from applied rows by a filter, so they trigger a full refresh.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martflow.functions.times import time_sql
from martflow.operators.incremental import Batch, batch_number
from martflow.operators.rows import literal_rows, union_all
from martflow.sources.tables import Table

logger = logging.getLogger(__name__)

_SCHEMA = "step bigint, load_time string, newest timestamp_ntz, row_count bigint"


class LoadStep(NamedTuple):
    """A single write: the ``rows`` of each source, stored under table batch ``number``.

    If ``rebuilds`` is set, ``rows`` holds all rows to date and must overwrite the table.
    """

    number: int
    rows: list[DataFrame]
    rebuilds: bool


class _Watermark(NamedTuple):
    """The latest applied load time of a source and the row count up to that time."""

    newest: datetime | None = None
    row_count: int = 0

    def covers(self, time_col: str) -> str:
        return f"{time_col} <= {time_sql(self.newest)}" if self.newest else "false"


def pending_steps(
    table: Table,
    sources: Mapping[str, DataFrame],
    batches: Sequence[Batch],
    full_refresh: bool = False,
) -> list[LoadStep]:
    """Plan the writes that load ``table`` to the end of ``batches``, one per batch with new rows.

    Args:
        sources: Source DataFrames keyed by the name of their load-time column. In the returned
            steps, each row also has the ``batch_no`` of the batch it was loaded in.
    """
    progress = Table(table.spark, f"{table.location}/_progress", _SCHEMA, keys=["step"])
    watermarks = dict.fromkeys(sources, _Watermark())
    if table.exists():
        saved_rows = (
            progress.read().filter(F.col("step") == table.last_batch()).collect()
        )
        watermarks |= {
            row.load_time: _Watermark(row.newest, row.row_count) for row in saved_rows
        }
        full_refresh |= not saved_rows

    windows = [batch.with_earlier() for batch in batches]
    batched_sources = {
        time_col: df.withColumn("batch_no", batch_number(windows, time_col))
        for time_col, df in sources.items()
    }
    stats = _count_source_rows(batched_sources, watermarks)
    applied = _compute_watermarks(sources, [row for row in stats if row.applied])
    if not full_refresh and any(
        applied[col].row_count > watermarks[col].row_count for col in sources
    ):
        logger.warning(
            "Rebuilding %s, as rows arrived with old load times", table.location
        )
        full_refresh = True

    pending_batches = sorted({row.batch_no for row in stats if not row.applied})
    if full_refresh or not (pending_batches or table.exists()):
        watermarks, pending_batches = dict.fromkeys(sources, _Watermark()), [
            batches[-1].number
        ]
    steps, progress_rows = [], []
    first_step_no = max(progress.last_batch() or 0, table.last_batch() or 0) + 1
    for step_no, batch_no in enumerate(pending_batches, first_step_no):
        next_watermarks = _compute_watermarks(
            sources, [r for r in stats if r.applied or r.batch_no <= batch_no]
        )
        step_dfs = [
            df.filter(
                f"{next_watermarks[col].covers(col)} AND NOT {watermarks[col].covers(col)}"
            )
            for col, df in batched_sources.items()
        ]
        steps.append(LoadStep(step_no, step_dfs, full_refresh))
        for time_col, watermark in next_watermarks.items():
            progress_rows.append(
                {"step": step_no, "load_time": time_col, **watermark._asdict()}
            )
        watermarks = next_watermarks
    if steps:
        # Watermarks are safe to write first: they take effect only once the table commits the step.
        progress_df = literal_rows(
            table.spark, progress_rows, progress.schema
        ).coalesce(1)
        progress.append(progress_df, steps[-1].number)
    return steps


def _count_source_rows(
    sources: Mapping[str, DataFrame], watermarks: Mapping[str, _Watermark]
) -> list[Row]:
    """Count the applied and the new rows per source and batch, reading only their load times."""
    load_times = union_all(
        df.selectExpr(
            f"'{time_col}' AS load_time",
            f"{time_col} AS loaded_at",
            f"{watermarks[time_col].covers(time_col)} AS applied",
            "batch_no",
        )
        for time_col, df in sources.items()
    )
    grouped = load_times.filter("loaded_at IS NOT NULL").groupBy(
        "load_time", "applied", "batch_no"
    )
    stats = grouped.agg(
        F.max("loaded_at").alias("newest"), F.count("*").alias("row_count")
    )
    return [row for row in stats.collect() if row.applied or row.batch_no is not None]


def _compute_watermarks(
    sources: Mapping[str, DataFrame], stats: Sequence[Row]
) -> dict[str, _Watermark]:
    def to_watermark(rows: Sequence[Row]) -> _Watermark:
        return _Watermark(
            max((r.newest for r in rows), default=None), sum(r.row_count for r in rows)
        )

    return {
        col: to_watermark([r for r in stats if r.load_time == col]) for col in sources
    }
