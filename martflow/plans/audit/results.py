"""Normalize and aggregate the model results passed to the run-end hook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.ordered import collect_in_order, with_group_row_number
from martflow.operators.rows import first_per_key

# Defaults for a missing model name or error message, and the maximum logged message length.
UNKNOWN_MODEL = "unknown"
UNKNOWN_ERROR = "Unknown error"
MAX_MESSAGE_LENGTH = 500


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate redelivered results by run ID and result number."""
    return results.dropDuplicates(["run_id", "result_no"])


def normalize_error_message(message_col: str) -> Column:
    """Format an error message for the log: fill in nulls, remove line breaks and truncate."""
    single_line = F.translate(
        F.coalesce(message_col, F.lit(UNKNOWN_ERROR)), "\n\r", " "
    )
    return F.substring(single_line, 1, MAX_MESSAGE_LENGTH)


def job_status(error_count_col: str) -> Column:
    """Derive the job status. Only results with status ``error`` fail a job."""
    return F.expr(f"if({error_count_col} > 0, 'FAILED', 'SUCCESS')")


def _model_name() -> Column:
    return F.coalesce("model_name", F.lit(UNKNOWN_MODEL)).alias("model_name")


def _execution_seconds() -> Column:
    is_finite = "abs(execution_time) < double('Infinity')"
    return F.expr(f"if({is_finite}, round(execution_time, 2), 0D) AS execution_seconds")


def normalize(results: DataFrame) -> DataFrame:
    """Deduplicate results, map statuses, fill in missing names and round seconds to two places."""
    status = F.expr(
        "if(status = 'error', 'FAILED', coalesce(upper(status), 'UNKNOWN')) AS status"
    )
    return deduplicate_results(results).select(
        "run_id", "result_no", _model_name(), status, _execution_seconds()
    )


def error_list(results: DataFrame) -> DataFrame:
    """Return each run's errors, numbered in result order, with normalized message and duration."""
    errors = results.filter("status = 'error'")
    message = normalize_error_message("message").alias("error_message")
    distinct_errors = errors.select(
        "run_id", "result_no", _model_name(), message, _execution_seconds()
    ).distinct()
    return with_group_row_number(
        distinct_errors, ["run_id"], ["result_no"], "error_no", sized_by=errors
    )


def _status_indicators() -> dict[str, Column]:
    return {
        "total_count": F.lit(1),
        "success_count": F.expr("int(status <=> 'success')"),
        "error_count": F.expr("int(status <=> 'error')"),
        "skip_count": F.expr("int(status <=> 'skipped')"),
    }


def status_counts(results: DataFrame) -> DataFrame:
    """Count results, successes, errors and skips per run. Other statuses only add to the total."""
    aggregations = (
        F.sum(indicator).alias(name) for name, indicator in _status_indicators().items()
    )
    return (
        results.select("run_id", "result_no", "status")
        .distinct()
        .groupBy("run_id")
        .agg(*aggregations)
    )


def first_errors(results: DataFrame) -> DataFrame:
    """Return the first ``error`` result per run and model, excluding null model names."""
    errors = results.filter("status = 'error' AND model_name IS NOT NULL")
    return first_per_key(errors, ["run_id", "model_name"], ["result_no"])


def summarize_runs(results: DataFrame) -> DataFrame:
    """Return each run's status counts, job status, and all and failed models in result order."""
    model_name = F.col("model_name")
    indicators = _status_indicators()
    runs = collect_in_order(
        results.select("run_id", "result_no", _model_name(), "status").distinct(),
        ["run_id"],
        ["result_no"],
        lists={
            "all_models": model_name,
            "failed_models": F.when(F.col("status") == "error", model_name),
        },
        totals=indicators,
        sized_by=results,
    )
    return runs.select(
        "run_id",
        *indicators,
        job_status("error_count").alias("job_status"),
        F.array_join("all_models", ",").alias("all_models"),
        F.array_join("failed_models", ",").alias("failed_models"),
    )
