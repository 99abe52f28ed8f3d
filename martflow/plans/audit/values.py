"""Column values that each of the four hooks writes to a log row, in ``timeline``'s internal format.

The start hooks produce complete rows from a call's columns and its ``process_step_id``. The end
hooks produce update expressions, which read the existing row and the columns named in their
docstrings. The expressions are independent of the data, so each set is cached per process.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.payloads import json_object, build_struct
from martflow.functions.times import millis_text, seconds_between
from martflow.plans.audit.calls import source_entries
from martflow.plans.audit.records import (
    ENDED,
    JOB_EXECUTION_TYPE,
    LOG_COLUMNS,
    ROW_ID,
    RUN,
    STARTED,
    STATUS,
)
from martflow.plans.audit.results import job_status, normalize_error_message
from martflow.plans.audit.timeline import Event
from martflow.sources.catalog import ROW_COUNT_COLUMNS

ColumnValues = dict[str, Column]

# The error type of rows that were closed because their run never ended.
ABANDONED = "RUN_ABANDONED"

_CALL_ROW_BIT = 1 << 52


def swap_call_and_row_id(column: str) -> Column:
    """Convert a call id to the id of the log row it creates, or vice versa.

    The ids differ in one high bit. This avoids collisions with older, sequentially numbered rows
    and gives a call the same row id on every rerun.
    """
    return F.col(column).bitwiseXOR(_CALL_ROW_BIT)


def execution_type(materialization: Column, full_refresh: Column) -> Column:
    """Map a model's materialization and refresh mode to its execution type."""
    is_incremental = materialization == "incremental"
    return (
        F.when(
            (materialization == "table") | (is_incremental & full_refresh),
            "TRUNCATE_FULL_LOAD",
        )
        .when(is_incremental, "INCREMENTAL_LOAD")
        .when(materialization == "view", "VIEW_REFRESH")
        .when(materialization == "ephemeral", "CTE_EPHEMERAL")
        .otherwise("FULL_LOAD")
    )


def _opened(event: Event, **values: Column) -> ColumnValues:
    called_at = F.col("called_at")
    return {
        **{
            name: F.expr(f"cast(null AS {data_type})")
            for name, data_type in LOG_COLUMNS.items()
        },
        ROW_ID: swap_call_and_row_id("call_id"),
        RUN: F.col(RUN),
        STATUS: F.lit("RUNNING"),
        "execution_completed_ind": F.lit("N"),
        STARTED: called_at,
        "error_message_obj": F.lit("null"),
        "insert_tmstp": called_at,
        "update_tmstp": called_at,
        "deleted_ind": F.lit("N"),
        **event.begins_timeline(),
        **values,
    }


def _completion_values(
    event: Event | None, status: Column, **values: Column
) -> ColumnValues:
    ended_at = F.col("ended_at")
    return {
        STATUS: status,
        "execution_completed_ind": F.lit("Y"),
        ENDED: ended_at,
        "update_tmstp": ended_at,
        "processing_time_sec": seconds_between(F.col(STARTED), ended_at),
        **(event.extends_timeline_once() if event else {}),
        **values,
    }


def _model_step_json(current_step: str, **fields: Column | str) -> Column:
    return json_object(
        model_name="model_name", current_step=F.lit(current_step), **fields
    )


@cache
def job_started() -> ColumnValues:
    """Return the values for a RUNNING job row, including the run's settings."""
    content = build_struct(
        invocation_id="run_id",
        project="project_name",
        target="run_settings.target_name",
    )
    return _opened(
        Event("JOB_START", "called_at", {"content": content}),
        record_type=F.lit("JOB"),
        execution_type_name=F.lit(JOB_EXECUTION_TYPE),
        source_obj=F.lit("null"),
        destination_obj=F.lit("null"),
        process_config_obj=json_object(
            invocation_id="run_id",
            project_name="project_name",
            target_name="run_settings.target_name",
            dbt_version="run_settings.dbt_version",
            run_started_at=millis_text("called_at"),
            which="run_settings.which",
            full_refresh=F.expr("full_refresh IS TRUE"),
            target_database="target_database",
            target_schema="target_schema",
            warehouse="run_settings.warehouse",
            threads="run_settings.threads",
        ),
        step_fields=json_object(current_step=F.lit("JOB_STARTED")),
    )


@cache
def model_started() -> ColumnValues:
    """Return a RUNNING model row's values: parents, destination, load type and zeroed counters."""
    materialization = F.expr("coalesce(materialization, 'view')")
    load_config = {
        "materialization": materialization,
        "execution_type": execution_type(materialization, F.col("full_refresh")),
    }
    target = {
        "database": "target_database",
        "schema": "target_schema",
        "table": "target_table",
    }
    full_name = F.expr("concat(target_database, '.', target_schema, '.', target_table)")
    content = build_struct(model="model_name", **load_config, **target)
    return _opened(
        Event("MODEL_START", "called_at", {"query_id": "query_id", "content": content}),
        record_type=F.lit("MODEL"),
        model_name=F.col("model_name"),
        execution_type_name=load_config["execution_type"],
        source_obj=F.to_json(F.map_from_entries(source_entries("depends_on"))),
        destination_obj=json_object(**target, **load_config, full_name=full_name),
        destination_table=full_name,
        process_config_obj=json_object(model_name="model_name", **load_config),
        query_id_start=F.col("query_id"),
        query_id_end=F.expr("string(null)"),
        step_fields=_model_step_json("MODEL_STARTED", query_id_start="query_id"),
        **dict.fromkeys(ROW_COUNT_COLUMNS, F.expr("0L")),
    )


@cache
def model_completed() -> ColumnValues:
    """Return the updates that mark a model row as SUCCESS.

    Requires ``ended_at``, ``end_query_id``, ``built_rows`` and the ``counters`` struct.
    """
    success = F.lit("SUCCESS")
    counters = {
        name: F.expr(f"coalesce(counters.{name}, 0)") for name in ROW_COUNT_COLUMNS
    }
    details = {
        "query_id": "end_query_id",
        "query_result": build_struct(
            rows_in_destination="built_rows", execution_status=success
        ),
        "metrics": build_struct(rows_total="built_rows", **counters),
        "content": build_struct(
            model="model_name",
            status=success,
            rows_processed="built_rows",
            destination_table="destination_table",
        ),
    }
    return _completion_values(
        Event("MODEL_COMPLETE", "ended_at", details),
        success,
        source_data_cnt=F.col("built_rows"),
        query_id_end=F.col("end_query_id"),
        step_fields=_model_step_json(
            "MODEL_COMPLETED",
            query_id_start="query_id_start",
            query_id_end="end_query_id",
        ),
        **counters,
    )


@cache
def model_failed() -> ColumnValues:
    """Return the updates that mark a model row as FAILED.

    Requires ``ended_at`` and the result's ``message``.
    """
    failed = F.lit("FAILED")
    message = normalize_error_message("message")
    content = build_struct(model="model_name", status=failed, error=message)
    query_ids = {"query_id_start": "query_id_start", "query_id_end": "query_id_end"}
    return _completion_values(
        Event(
            "MODEL_FAILED", "ended_at", {"error_message": message, "content": content}
        ),
        failed,
        error_message_obj=json_object(
            error_type=F.lit("MODEL_EXECUTION_FAILED"),
            error_message=message,
            status=failed,
        ),
        step_fields=_model_step_json("MODEL_FAILED", **query_ids, status=failed),
    )


@cache
def job_closed() -> ColumnValues:
    """Return the updates that record a job's final status.

    Requires ``ended_at`` and the columns of ``results.status_counts``.
    """
    status = job_status("error_count")
    return _completion_values(
        Event("JOB_COMPLETE", "ended_at", {"content": build_struct(status=status)}),
        status,
        error_message_obj=F.when(
            F.expr("error_count > 0"),
            json_object(error_count="error_count", status=status),
        ),
        step_fields=json_object(
            current_step=F.lit("JOB_COMPLETED"),
            job_status=status,
            total_models="total_count",
            successful_models="success_count",
            failed_models="error_count",
            skipped_models="skip_count",
        ),
    )


@cache
def abandoned(step_type: str | None) -> ColumnValues:
    """Return the updates that mark a row of an abandoned run as FAILED.

    Requires ``ended_at``, ``checked_at`` and the reason in ``message``. A ``step_type`` event is
    appended to the timeline; pass ``None`` for rows without a timeline.
    """
    failed = F.lit("FAILED")
    job_step = json_object(current_step=F.lit("JOB_FAILED"), job_status=failed)
    return _completion_values(
        (
            Event(step_type, "ended_at", {"error_message": "message"})
            if step_type
            else None
        ),
        failed,
        update_tmstp=F.col("checked_at"),
        error_message_obj=json_object(
            error_type=F.lit(ABANDONED), error_message="message", status=failed
        ),
        step_fields=(
            model_failed()["step_fields"] if step_type == "MODEL_FAILED" else job_step
        ),
    )
