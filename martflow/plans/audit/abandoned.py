"""Detect runs that were killed before their end hook and close their log rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import parse_json_column
from martflow.functions.times import time_literal
from martflow.operators.joins import skew_join
from martflow.operators.rows import union_all
from martflow.plans.audit import values
from martflow.plans.audit.calls import filter_hook_calls
from martflow.plans.audit.records import (
    ENDED,
    LOG_COLUMNS,
    LOG_KEY,
    RUN,
    STARTED,
    STATUS,
    job_rows,
    model_rows,
    latest_rows,
    run_key,
)
from martflow.plans.audit.timeline import pack, unpack_jobs, unpack_models
from martflow.session import checkpoint


def fail_abandoned_rows(
    log: DataFrame, calls: DataFrame, checked_at: datetime, idle_limit: timedelta
) -> DataFrame:
    """Return the latest RUNNING rows of abandoned runs, marked FAILED at the run's last activity.

    A run is abandoned if it has neither an end call nor a closed job row, and neither its rows nor
    its calls show any activity within ``idle_limit`` of ``checked_at``. Models with a pending end
    call are skipped, since that call will close them.
    """
    latest_log = latest_rows(log)
    abandoned_runs = _find_abandoned_runs(latest_log, calls, checked_at - idle_limit)
    pending_ends = filter_hook_calls(calls, "model_end", "model_name").select(
        run_key(), F.lit("MODEL").alias("record_type"), "model_name"
    )
    stale = skew_join(
        latest_log.filter(F.col(STATUS) == "RUNNING"), abandoned_runs, [RUN]
    )
    stale = checkpoint(skew_join(stale, pending_ends.distinct(), LOG_KEY, "left_anti"))
    reason = (
        f"The run was abandoned: it never ended and was idle for more than {idle_limit}"
    )
    to_fail = stale.withColumns(
        {"checked_at": time_literal(checked_at), "message": F.lit(reason)}
    )

    other_rows = to_fail.filter("(record_type IN ('JOB', 'MODEL')) IS NOT TRUE")
    return union_all(
        [
            pack(
                unpack_jobs(job_rows(to_fail)).withColumns(
                    values.abandoned("JOB_FAILED")
                )
            ),
            pack(
                unpack_models(model_rows(to_fail)).withColumns(
                    values.abandoned("MODEL_FAILED")
                )
            ),
            other_rows.withColumns(values.abandoned(None)).select(*LOG_COLUMNS),
        ]
    )


def get_rows_closed_at(log: DataFrame, checked_at: datetime) -> DataFrame:
    """Return the rows closed as abandoned at ``checked_at``, with the reason as ``error_message``."""
    error = parse_json_column(
        "error_message_obj", "struct<error_type:string, error_message:string>"
    )
    updated = log.filter(F.col("update_tmstp") == time_literal(checked_at))
    closed = updated.withColumn("error", error).filter(
        F.col("error.error_type") == values.ABANDONED
    )
    return closed.select(*log.columns, "error.error_message")


def _find_abandoned_runs(
    latest_log: DataFrame, calls: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each abandoned run with its last activity time as ``ended_at``."""
    log_activity = latest_log.selectExpr(
        RUN,
        f"greatest({STARTED}, {ENDED}, insert_tmstp, update_tmstp) AS active_at",
        f"coalesce(record_type, 'JOB') = 'JOB' AND {STATUS} != 'RUNNING' AS has_ended",
    )
    call_activity = calls.select(run_key(), "called_at", F.col("hook") == "run_end")
    by_run = log_activity.union(call_activity).groupBy(RUN)
    states = by_run.agg(
        F.max("active_at").alias("ended_at"), F.max("has_ended").alias("has_ended")
    )
    is_idle = F.col("ended_at") < time_literal(cutoff)
    return states.filter(is_idle & ~F.col("has_ended")).drop("has_ended")
