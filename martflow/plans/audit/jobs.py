"""Jobs that write and maintain the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martflow.defaults import ABANDONMENT_CHECK_TIME
from martflow.functions.payloads import parse_json_column
from martflow.functions.times import utc_now
from martflow.operators.rows import sort_into_range_partitions
from martflow.plans.audit import (
    calls,
    hooks,
    payloads,
    results,
    single_record,
    statements,
    store,
)
from martflow.plans.audit.records import (
    ENDED,
    LOG_KEY,
    MODEL_KEY,
    ROW_ID,
    RUN,
    STARTED,
    STATUS,
    latest_model_rows,
    latest_rows,
)
from martflow.plans.audit.store import AuditLog
from martflow.plans.audit.timeline import explode_events
from martflow.plans.audit.values import swap_call_and_row_id
from martflow.session import resolve_output_dir
from martflow.sources.catalog import (
    EXECUTION_LOG,
    HOOK_CALLS,
    QUERY_HISTORY,
    ROW_COUNT_COLUMNS,
    RUN_RESULTS,
)
from martflow.sources.tables import get_output_table

_OUTCOME_COLUMNS = (ROW_ID, STATUS, "execution_completed_ind", ENDED)
_RUN_STATE_COLUMNS = (
    *LOG_KEY,
    STATUS,
    "execution_completed_ind",
    STARTED,
    ENDED,
    "processing_time_sec",
    "source_data_cnt",
    "rows_inserted",
)


def open_audit_log(spark: SparkSession, output_dir: str | None) -> AuditLog:
    """Open the audit log in the output directory."""
    return AuditLog(
        spark, f"{resolve_output_dir(spark, output_dir)}/{EXECUTION_LOG.table}"
    )


def _bootstrap_log(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AuditLog:
    """Open the audit log in the output directory, seeded with the rows of the source log."""
    return open_audit_log(spark, output_dir).adopt(EXECUTION_LOG.read(spark, data_dir))


def _read_hook_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        source.read(spark, data_dir)
        for source in (HOOK_CALLS, RUN_RESULTS, QUERY_HISTORY)
    ]


def build_execution_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and upsert the log rows of all runs that have hook calls; return each row's state.

    Runs logged to the same directory by other means are left unchanged.
    """
    log_df = hooks.build_log_from_calls(*_read_hook_inputs(spark, data_dir))
    return (
        open_audit_log(spark, output_dir)
        .table.upsert(log_df)
        .last_written()
        .select(*_RUN_STATE_COLUMNS)
    )


def apply_hook_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending hook calls to the stored log; return the latest state per key."""
    log = _bootstrap_log(spark, data_dir, output_dir)
    log.apply_calls(*_read_hook_inputs(spark, data_dir))
    return latest_rows(log.read()).select(*_RUN_STATE_COLUMNS)


def log_open_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a RUNNING job row per run start; return the new rows' settings and first event."""
    new_jobs = open_audit_log(spark, output_dir).open_jobs(
        HOOK_CALLS.read(spark, data_dir)
    )
    settings_schema = """struct<project_name:string, target_database:string, full_refresh:boolean,
        target_name:string, warehouse:string, threads:bigint>"""
    return new_jobs.select(
        "*",
        swap_call_and_row_id(ROW_ID).alias("call_id"),
        parse_json_column("process_config_obj", settings_schema).alias("settings"),
        explode_events("step_type:string, title:string, timestamp:string"),
    ).selectExpr(
        "call_id",
        RUN,
        "record_type",
        STATUS,
        "execution_completed_ind",
        "execution_type_name",
        STARTED,
        "settings.*",
        "event.step_type",
        "event.title",
        "event.timestamp AS event_timestamp",
    )


def log_open_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a RUNNING model row per model start; return the new rows' target and first event."""
    new_models = open_audit_log(spark, output_dir).open_models(
        HOOK_CALLS.read(spark, data_dir)
    )
    target_schema = "struct<materialization:string, full_name:string>"
    step_schema = """struct<query_id_start:string,
        execution_timeline:array<struct<title:string, timestamp:string>>>"""
    return new_models.select(
        "*",
        swap_call_and_row_id(ROW_ID).alias("call_id"),
        parse_json_column("destination_obj", target_schema).alias("target"),
        parse_json_column("step_execution_obj", step_schema).alias("step"),
    ).selectExpr(
        "call_id",
        *MODEL_KEY,
        STATUS,
        STARTED,
        "step.query_id_start",
        "target.materialization",
        "execution_type_name",
        "target.full_name",
        "step.execution_timeline[0].title AS title",
        "step.execution_timeline[0].timestamp AS event_timestamp",
    )


def log_complete_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply model-end calls to the stored log; return the latest row of every model."""
    log = _bootstrap_log(spark, data_dir, output_dir)
    log.complete_models(
        HOOK_CALLS.read(spark, data_dir), QUERY_HISTORY.read(spark, data_dir)
    )
    metric_columns = (
        "update_tmstp",
        "processing_time_sec",
        "source_data_cnt",
        *ROW_COUNT_COLUMNS,
    )
    return latest_model_rows(log.read()).select(
        *MODEL_KEY, *_OUTCOME_COLUMNS, *metric_columns
    )


def log_fail_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark failed models of ended runs as FAILED in the log; return the rows with their error."""
    log = _bootstrap_log(spark, data_dir, output_dir)
    failed = log.fail_models(
        HOOK_CALLS.read(spark, data_dir), RUN_RESULTS.read(spark, data_dir)
    )
    error = parse_json_column(
        "error_message_obj", "struct<error_type:string, error_message:string>"
    )
    return failed.withColumn("error", error).select(
        *MODEL_KEY, *_OUTCOME_COLUMNS, "processing_time_sec", "error.*"
    )


def log_close_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the stored job rows of ended runs; return them with their result counts."""
    log = _bootstrap_log(spark, data_dir, output_dir)
    closed = log.close_jobs(
        HOOK_CALLS.read(spark, data_dir), RUN_RESULTS.read(spark, data_dir)
    )
    counts_schema = """struct<total_models:bigint, successful_models:bigint, failed_models:bigint,
        skipped_models:bigint>"""
    return closed.withColumns(
        {
            "counts": parse_json_column("step_execution_obj", counts_schema),
            "error_count": parse_json_column(
                "error_message_obj", "bigint", "error_count"
            ),
        }
    ).select(RUN, *_OUTCOME_COLUMNS, "processing_time_sec", "counts.*", "error_count")


def close_abandoned_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checked_at: datetime = ABANDONMENT_CHECK_TIME,
    idle_limit: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Mark stored rows left RUNNING by killed runs as FAILED; return them with the reason."""
    log = _bootstrap_log(spark, data_dir, output_dir)
    closed = log.close_abandoned(
        HOOK_CALLS.read(spark, data_dir), checked_at, idle_limit
    )
    time_columns = (STARTED, ENDED, "update_tmstp", "processing_time_sec")
    status_columns = (STATUS, "execution_completed_ind")
    return closed.select(
        ROW_ID, *LOG_KEY, *status_columns, *time_columns, "error_message"
    )


def log_append_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished model's timeline with its completion event, repairing malformed ones."""
    log = EXECUTION_LOG.read(spark, data_dir)
    hook_calls = HOOK_CALLS.read(spark, data_dir)
    return hooks.completed_timelines(log, hook_calls)


def log_latest_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest log row per key, clustered for lookups by run, record type and model."""
    compacted = sort_into_range_partitions(
        store.compact(EXECUTION_LOG.read(spark, data_dir)), LOG_KEY
    )
    stored = (
        get_output_table(spark, output_dir, "compacted_log").replace(compacted).read()
    )
    return stored.select(
        *LOG_KEY, ROW_ID, STATUS, "insert_tmstp", "update_tmstp", "key_rows"
    )


def migrate_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the log migrated to the job-and-model schema. The source is not modified."""
    # Infer the schema from the files, because a legacy log may have missing or extra columns.
    migrated = store.migrate(
        spark.read.parquet(EXECUTION_LOG.path(data_dir), mergeSchema=True)
    )
    stored = (
        get_output_table(spark, output_dir, "migrated_log").replace(migrated).read()
    )
    return stored.select(
        ROW_ID, *LOG_KEY, "parent_step_id", STATUS, *ROW_COUNT_COLUMNS, "update_tmstp"
    )


def import_log_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log with typed payloads, quarantine invalid ones, and count payloads by shape."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    decoded = payloads.decode(EXECUTION_LOG.read_spread(spark, data_dir))
    typed_log = (
        get_output_table(spark, resolved_dir, "typed_log").replace(decoded).read()
    )
    get_output_table(spark, resolved_dir, "quarantined_payloads").replace(
        payloads.invalid_payloads(typed_log)
    )
    return payloads.shape_counts(typed_log)


def export_log_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log built from hook calls as JSON Lines, then read the export back."""
    path = f"{resolve_output_dir(spark, output_dir)}/log_export/{utc_now():%Y%m%dT%H%M%S%f}"
    payloads.export_json_lines(
        hooks.build_log_from_calls(*_read_hook_inputs(spark, data_dir)), path
    )
    return payloads.read_json_lines(spark, path)


def build_single_record_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per run with its models nested, and return a summary of the records."""
    records = single_record.build_run_records(
        EXECUTION_LOG.read(spark, data_dir), RUN_RESULTS.read(spark, data_dir)
    )
    stored = (
        get_output_table(spark, output_dir, "single_record_log").replace(records).read()
    )
    return single_record.summarize_run_records(stored)


def model_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model start's dependencies as numbered source entries with a type and name."""
    return calls.model_dependencies(HOOK_CALLS.read(spark, data_dir))


def resolve_statement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one set of row counts per statement from the session and account query histories."""
    return statements.resolve_metrics(QUERY_HISTORY.read(spark, data_dir))


def normalize_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize model results to the values used in the audit log."""
    return results.normalize(RUN_RESULTS.read(spark, data_dir))


def run_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's results: counts, overall status, and lists of all and failed models."""
    return results.summarize_runs(RUN_RESULTS.read(spark, data_dir))


def run_error_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error result in order, including those of models without a log row."""
    return results.error_list(RUN_RESULTS.read(spark, data_dir))
