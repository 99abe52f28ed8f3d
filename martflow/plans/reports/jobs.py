"""Report jobs. Audit log reports cover all runs unless filtered by ``run_id``.

``data_dir`` may contain an external log, the log written by this library's own runs, or both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.ordered import with_global_row_number
from martflow.operators.rows import union_all
from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.audit.records import filter_log
from martflow.plans.reports import legacy, runs, usage
from martflow.sources.catalog import (
    EXECUTION_LOG,
    HOOK_CALLS,
    QUERY_HISTORY,
    STORAGE_USAGE,
    WAREHOUSE_METERING,
)
from martflow.sources.files import glob


def _log(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    read_external_log: Callable[[SparkSession, str], DataFrame] = EXECUTION_LOG.read,
) -> DataFrame:
    audit_log = open_audit_log(spark, data_dir)
    log_dfs = []
    if audit_log.table.exists():
        log_dfs.append(audit_log.read())
    if not log_dfs or (
        not audit_log.has_adopted() and glob(spark, EXECUTION_LOG.path(data_dir))
    ):
        log_dfs.append(read_external_log(spark, data_dir))
    return filter_log(union_all(log_dfs), run_id)


def _read_log_for_parsing(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    model: str | None = None,
) -> DataFrame:
    return filter_log(
        _log(spark, data_dir, run_id, EXECUTION_LOG.read_spread), model=model
    )


def job_records(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List each run's job and model records, numbered in both job-first and models-first order."""
    return runs.job_records(_log(spark, data_dir, run_id))


def job_models(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List each run's models with status, row count and destination table."""
    return runs.get_job_models(_log(spark, data_dir, run_id))


def job_summary(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Summarize each job's status, timings, total rows and model counts."""
    return runs.job_summary(_log(spark, data_dir, run_id))


def job_with_models(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Join each job to its models."""
    return runs.job_with_models(_log(spark, data_dir, run_id))


def job_timeline(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Merge each run's job and model events into one timeline."""
    return runs.job_timeline(_read_log_for_parsing(spark, data_dir, run_id))


def job_error_rollup(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Aggregate each run's model errors into a count and an ordered list."""
    return runs.summarize_job_errors(_log(spark, data_dir, run_id))


def failed_models(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List the failed models with their table and error, newest first."""
    return runs.failed_models(_log(spark, data_dir, run_id))


def run_progress(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Compute running counts of started, completed, failed and in-progress models for each run."""
    return runs.run_progress(_log(spark, data_dir, run_id))


def rows_affected_rollup(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Report each model's inserted, updated and deleted row counts, along with its run's totals."""
    return runs.summarize_rows_affected(_log(spark, data_dir, run_id))


def model_sources(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """List each logged model's direct dependencies, optionally filtered by ``model``."""
    return runs.model_sources(_read_log_for_parsing(spark, data_dir, run_id, model))


def model_timeline(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """List each logged model's timeline events, optionally filtered by ``model``."""
    return runs.get_model_timeline(
        _read_log_for_parsing(spark, data_dir, run_id, model)
    )


def dependency_type_counts(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Count each run's dependencies by type."""
    return runs.count_dependencies_by_type(
        _read_log_for_parsing(spark, data_dir, run_id)
    )


def seed_and_snapshot_dependents(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Find the models that depend directly on a seed or a snapshot."""
    return runs.find_dependents_by_parent_type(
        _read_log_for_parsing(spark, data_dir, run_id), "seed", "snapshot"
    )


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's monthly attempts, failure rate and build time."""
    return runs.summarize_model_health(_log(spark, data_dir))


def approx_model_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail build times for each load type."""
    return runs.estimate_build_time_percentiles(_log(spark, data_dir))


def legacy_model_details(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Explode the models nested in legacy records into typed rows."""
    return legacy.get_model_details(_read_log_for_parsing(spark, data_dir, run_id))


def legacy_job_summary(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Summarize the duration and model counts of each legacy job, newest first."""
    return legacy.summarize_jobs(_log(spark, data_dir, run_id))


def legacy_failed_models(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List the failed models in legacy records."""
    return legacy.failed_models(_read_log_for_parsing(spark, data_dir, run_id))


def legacy_model_sources(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    model: str = "dim_customers",
) -> DataFrame:
    """Look up one model's sources in every legacy record."""
    return legacy.get_model_sources(
        _read_log_for_parsing(spark, data_dir, run_id), model
    )


def legacy_source_counts(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List and count each model's source keys in legacy records."""
    return legacy.count_model_sources(_read_log_for_parsing(spark, data_dir, run_id))


def legacy_distinct_sources(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List the distinct sources that each legacy run used."""
    return legacy.get_distinct_sources(_read_log_for_parsing(spark, data_dir, run_id))


def legacy_source_dependents(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    pattern: str = "%customers%",
) -> DataFrame:
    """Find the models in legacy records with a direct dependency whose name matches ``pattern``."""
    return legacy.find_source_dependents(
        _read_log_for_parsing(spark, data_dir, run_id), pattern
    )


def recent_queries(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """List the ``count`` most recent statements in the query history."""
    return usage.get_recent_statements(QUERY_HISTORY.read(spark, data_dir), count)


def storage_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the storage used per database and day, newest day first."""
    order_by = [F.desc("usage_date"), "database_name"]
    return with_global_row_number(
        STORAGE_USAGE.read(spark, data_dir), order_by, "list_position"
    )


def compute_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credits used per warehouse and hour, newest hour first."""
    hourly_usage = WAREHOUSE_METERING.read(spark, data_dir).select(
        "warehouse_name", "start_time", "end_time", "warehouse_size", "credits_used"
    )
    return with_global_row_number(
        hourly_usage, [F.desc("start_time"), "warehouse_name"], "list_position"
    )


def model_statement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's statement time into compilation and execution."""
    query_history = QUERY_HISTORY.read(spark, data_dir)
    hook_calls = HOOK_CALLS.read(spark, data_dir)
    return usage.summarize_statement_times(query_history, hook_calls)


def model_credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute billed credits to models, other statements and idle time."""
    inputs = (WAREHOUSE_METERING, QUERY_HISTORY, HOOK_CALLS)
    return usage.attribute_credits(*(source.read(spark, data_dir) for source in inputs))
