"""Streaming audit tables built from the hook calls of running jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import hour_start, seconds_between
from martflow.operators.joins import skew_join
from martflow.operators.rows import union_all
from martflow.plans.audit.calls import filter_hook_calls
from martflow.plans.audit.hooks import run_ends
from martflow.plans.audit.records import ENDED, LOG_KEY, RUN, STARTED, STATUS, run_key
from martflow.session import checkpoint
from martflow.sources.tables import Table
from martflow.streaming.feed import StreamingTable

# Two columns are internal state: finished_at (latest end call), failed_at (latest failed run end).
_STATUS_SCHEMA = f"""{RUN} string, record_type string, model_name string, {STATUS} string,
    {STARTED} timestamp_ntz, {ENDED} timestamp_ntz, processing_time_sec bigint,
    finished_at timestamp_ntz, failed_at timestamp_ntz"""
_STATUS_TIMES = (STARTED, "finished_at", "failed_at")

_OPEN_START_SCHEMA = """call_id bigint, run_id string, model_name string, started_at timestamp_ntz,
    deadline timestamp_ntz, overdue boolean"""
_CALL_SPAN_SCHEMA = """run_id string, hook string, model_name string, first_call timestamp_ntz,
    last_call timestamp_ntz"""


def run_status(
    calls_df: DataFrame, results_df: DataFrame, location: str
) -> StreamingTable:
    """Maintain the current status of every job and model.

    Status is derived from the maximum start, finish and failure timestamps, so out-of-order and
    duplicate calls are safe. If an end event arrives first, its row is hidden until the start does.
    """
    table = Table(calls_df.sparkSession, location, _STATUS_SCHEMA, keys=LOG_KEY)
    errors_df = (
        results_df.filter("status = 'error'").select("run_id", "model_name").distinct()
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        times_df = _aggregate_latest_times(_extract_status_times(batch_df, errors_df))
        if table.exists():
            times_df = checkpoint(times_df)
            times_df = _aggregate_latest_times(
                union_all([times_df, table.read_for(times_df.select(*LOG_KEY))])
            )
        ended_at = F.coalesce("failed_at", "finished_at")
        status = (
            F.when(F.isnotnull("failed_at"), "FAILED")
            .when(F.isnotnull("finished_at"), "SUCCESS")
            .otherwise("RUNNING")
        )
        duration = seconds_between(F.col(STARTED), ended_at)
        table.upsert(
            times_df.withColumns(
                {STATUS: status, ENDED: ended_at, "processing_time_sec": duration}
            )
        )

    def read() -> DataFrame:
        return (
            table.read().filter(F.isnotnull(STARTED)).drop("finished_at", "failed_at")
        )

    return StreamingTable(calls_df, location, write_batch, read)


def _extract_status_times(calls_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Extract status timestamps, using the run end as the failure time for jobs and models."""
    events_df = calls_df.filter(
        "hook IN ('run_start', 'run_end', 'model_start', 'model_end')"
    ).selectExpr(
        "run_id",
        "if(startswith(hook, 'run'), 'JOB', 'MODEL') AS record_type",
        "if(startswith(hook, 'run'), null, model_name) AS model_name",
        f"if(endswith(hook, 'start'), called_at, null) AS {STARTED}",
        "if(endswith(hook, 'end'), called_at, null) AS finished_at",
    )
    failed_df = skew_join(errors_df, run_ends(calls_df), ["run_id"]).selectExpr(
        "run_id",
        "ended_at AS failed_at",
        "stack(2, 'MODEL', model_name, 'JOB', null) AS (record_type, model_name)",
    )
    valid_df = union_all([events_df, failed_df]).filter(
        "record_type = 'JOB' OR model_name IS NOT NULL"
    )
    return valid_df.withColumn(RUN, run_key())


def _aggregate_latest_times(df: DataFrame) -> DataFrame:
    return df.groupBy(*LOG_KEY).agg(
        *(F.max(name).alias(name) for name in _STATUS_TIMES)
    )


def stuck_models(
    calls_df: DataFrame, location: str, timeout: timedelta
) -> StreamingTable:
    """Maintain an alert for each model start with no model end or run end within ``timeout``.

    Timeouts use event time only: the current time is the maximum ``called_at`` seen, and an on-time
    end event clears the alert even if it arrives days late. State is stored in three tables:
    ``call_spans`` (first and last timestamp per call type), ``open_starts`` (starts with no on-time
    end yet) and ``clock`` (one row with the current event time). Each micro-batch reads only the
    state for its own runs, plus the starts that are not yet overdue.
    """
    spark = calls_df.sparkSession
    spans = Table(spark, f"{location}/call_spans", _CALL_SPAN_SCHEMA, ["run_id"])
    open_starts = Table(
        spark, f"{location}/open_starts", _OPEN_START_SCHEMA, ["run_id", "call_id"]
    )
    clock = Table(spark, f"{location}/clock", "last_call timestamp_ntz")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not spans.holds_batch(batch_id):
            ended_model = F.expr(
                "if(hook = 'model_end', model_name, null) AS model_name"
            )
            times = F.min("called_at").alias("first_call"), F.max("called_at").alias(
                "last_call"
            )
            spans.append(
                batch_df.groupBy("run_id", "hook", ended_model).agg(*times), batch_id
            )
        new_starts_df = filter_hook_calls(
            batch_df, "model_start", "model_name"
        ).withColumns(
            {"started_at": F.col("called_at"), "deadline": F.col("called_at") + timeout}
        )
        times = spans.last_written().select("last_call").union(clock.read())
        max_event_time = (
            clock.replace(times.agg(F.max("last_call").alias("last_call")))
            .read()
            .scalar()
        )
        # Open starts from other runs were already checked against their end events.
        run_ids_df = spans.last_written().select("run_id")
        candidates_df = open_starts.read_for(run_ids_df).union(
            open_starts.read().filter("NOT overdue")
        )
        changes_df = _find_changed_starts(
            new_starts_df, candidates_df, spans.read_for(run_ids_df), max_event_time
        )
        open_starts.upsert(changes_df, delete_when=F.col("closed"))

    def read() -> DataFrame:
        return open_starts.read().filter("overdue").drop("overdue")

    return StreamingTable(calls_df, location, write_batch, read)


def _find_changed_starts(
    new_starts_df: DataFrame,
    open_starts_df: DataFrame,
    spans_df: DataFrame,
    max_event_time: Column,
) -> DataFrame:
    """Return the model starts whose state changed, with ``closed`` and ``overdue`` flags."""
    starts_df = (
        union_all([new_starts_df, open_starts_df])
        .groupBy(*open_starts_df.drop("overdue").columns)
        .agg(F.max("overdue").alias("stored_as"))
    )
    for hook, keys in (
        ("model_end", ["run_id", "model_name"]),
        ("run_end", ["run_id"]),
    ):
        first_ends_df = (
            filter_hook_calls(spans_df, hook)
            .groupBy(*keys)
            .agg(F.min("first_call").alias(hook))
        )
        starts_df = skew_join(starts_df, first_ends_df, keys, "left")
    flagged_df = starts_df.withColumns(
        {
            "closed": F.expr("(least(model_end, run_end) <= deadline) IS TRUE"),
            "overdue": F.col("deadline") < max_event_time,
        }
    )
    return flagged_df.filter("stored_as IS DISTINCT FROM if(closed, null, overdue)")


def stream_hourly_activity(calls_df: DataFrame, location: str) -> StreamingTable:
    """Maintain hourly counts of runs, model starts, completions and rows built per project.

    Duplicates can arrive arbitrarily late, so all calls are stored in ``counted_calls`` and each
    micro-batch recomputes its affected hours from that table. Unlike streaming ``dropDuplicates``,
    this avoids unbounded state store growth and partially deduplicates before the shuffle.
    """
    spark = calls_df.sparkSession
    keys = ["project_name", "hour_start"]
    events_df = calls_df.withColumn(
        "hour_start", hour_start(F.col("called_at"))
    ).select(*keys, "call_id", "hook", "model_rows")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("count_if(hook = 'run_start') AS runs_started"),
            F.expr("count_if(hook = 'model_start') AS models_started"),
            F.expr("count_if(hook = 'model_end') AS models_completed"),
            F.expr(
                "coalesce(sum(if(hook = 'model_end', model_rows, null)), 0) AS rows_built"
            ),
        )

    calls_table = Table(
        spark,
        f"{location}/counted_calls",
        events_df.schema,
        ["hour_start", "project_name"],
    )
    hourly_table = Table(
        spark, f"{location}/hours", aggregate_hourly(events_df).schema, keys=keys
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not calls_table.holds_batch(batch_id):
            calls_table.append(batch_df.distinct(), batch_id)
        affected_df = calls_table.last_written()
        if hourly_table.exists():
            affected_df = calls_table.read_for(
                affected_df.select(*calls_table.keys)
            ).distinct()
        hourly_table.upsert(aggregate_hourly(affected_df))

    return StreamingTable(events_df, location, write_batch, hourly_table.read)
