"""Reports on the legacy log format, which stores one row per run with its models nested in JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import parse_json_column
from martflow.functions.times import seconds_between
from martflow.operators.ordered import with_global_row_number, with_group_row_number
from martflow.plans.audit.records import (
    ENDED,
    JOB_EXECUTION_TYPE,
    ROW_ID,
    RUN,
    SOURCES_BY_MODEL_TYPE,
    STARTED,
    STATUS,
    legacy_rows,
)
from martflow.session import checkpoint

_RECORD_ID_COLUMNS = (ROW_ID, RUN)
_SOURCE_ENTRY_COLUMNS = (
    "key AS source_key",
    "value.type AS source_type",
    "value.name AS source_name",
    "value.node_id",
)


def _explode_nested_models(log_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Explode the ``models`` array into rows with a 1-based position and ``fields_ddl`` columns."""
    models = parse_json_column(
        "step_execution_obj", f"array<struct<{fields_ddl}>>", "models"
    )
    exploded_df = legacy_rows(log_df).select(*_RECORD_ID_COLUMNS, F.posexplode(models))
    return exploded_df.selectExpr(*_RECORD_ID_COLUMNS, "pos + 1L AS model_no", "col.*")


def _parse_sources_per_model(log_df: DataFrame) -> DataFrame:
    """Parse ``source_obj`` into one row per model, with its sources in the ``entries`` map.

    Models whose value is not a JSON object are dropped.
    """
    models = F.explode(parse_json_column("source_obj", SOURCES_BY_MODEL_TYPE)).alias(
        "model_name", "entries"
    )
    return (
        legacy_rows(log_df)
        .select(*_RECORD_ID_COLUMNS, models)
        .filter("entries IS NOT NULL")
    )


def _explode_source_entries(log_df: DataFrame) -> DataFrame:
    exploded_df = _parse_sources_per_model(log_df).select(
        *_RECORD_ID_COLUMNS, "model_name", F.explode("entries")
    )
    return exploded_df.selectExpr(
        *_RECORD_ID_COLUMNS, "model_name", *_SOURCE_ENTRY_COLUMNS
    )


def get_model_details(log_df: DataFrame) -> DataFrame:
    """Return the status, start and end times, and duration of each nested model."""
    return _explode_nested_models(
        log_df,
        """model_name:string, status:string, start_time:timestamp_ntz, end_time:timestamp_ntz,
        duration_seconds:bigint""",
    )


def failed_models(log_df: DataFrame) -> DataFrame:
    """Return the failed nested models with their error message and execution time in seconds."""
    fields_ddl = (
        "model_name:string, status:string, error:string, execution_time_seconds:double"
    )
    failed_df = _explode_nested_models(log_df, fields_ddl).filter("status = 'FAILED'")
    return failed_df.drop("status").withColumnRenamed("error", "error_message")


def summarize_jobs(log_df: DataFrame) -> DataFrame:
    """Return each job's duration and stored model counts, numbered newest first."""
    counts_schema = (
        "struct<total_models:bigint, success:bigint, failed:bigint, skipped:bigint>"
    )
    jobs = (
        legacy_rows(log_df)
        .filter(F.col("execution_type_name") == JOB_EXECUTION_TYPE)
        .withColumns(
            {
                "counts": parse_json_column("destination_data_cnt_obj", counts_schema),
                "total_duration_seconds": seconds_between(F.col(STARTED), F.col(ENDED)),
            }
        )
        .selectExpr(
            *_RECORD_ID_COLUMNS,
            STATUS,
            STARTED,
            ENDED,
            "total_duration_seconds",
            "counts.total_models",
            "counts.success AS success_models",
            "counts.failed AS failed_models",
            "counts.skipped AS skipped_models",
            "insert_tmstp",
        )
    )
    return with_global_row_number(
        jobs, [F.desc("insert_tmstp"), ROW_ID], "list_position"
    ).drop("insert_tmstp")


def get_model_sources(log_df: DataFrame, model: str) -> DataFrame:
    """Return the sources of ``model`` in each record.

    A record with no sources for the model yields one row with null source columns.
    """
    entries = F.try_element_at(
        parse_json_column("source_obj", SOURCES_BY_MODEL_TYPE), F.lit(model)
    )
    return (
        legacy_rows(log_df)
        .select(*_RECORD_ID_COLUMNS, F.explode_outer(entries))
        .selectExpr(*_RECORD_ID_COLUMNS, *_SOURCE_ENTRY_COLUMNS)
    )


def count_model_sources(log_df: DataFrame) -> DataFrame:
    """Return each nested model's lexicographically sorted source keys and source count."""
    return _parse_sources_per_model(log_df).selectExpr(
        *_RECORD_ID_COLUMNS,
        "model_name",
        "array_join(sort_array(map_keys(entries)), ',') AS source_keys",
        "bigint(size(entries)) AS source_count",
    )


def get_distinct_sources(log_df: DataFrame) -> DataFrame:
    """Return each run's distinct sources, numbered in order of type, name and node ID."""
    source_columns = ["source_type", "source_name", "node_id"]
    # Record size does not predict a run's source count, so detect skew on the deduplicated result.
    distinct_sources = checkpoint(
        _explode_source_entries(log_df).select(RUN, *source_columns).distinct()
    )
    order_by = [F.asc_nulls_last(column) for column in source_columns]
    numbered_df = with_group_row_number(
        distinct_sources, [RUN], order_by, "run_position"
    )
    return numbered_df.select(RUN, "run_position", *source_columns)


def find_source_dependents(log_df: DataFrame, pattern: str) -> DataFrame:
    """Return the models directly downstream of a source whose name is ``LIKE`` the ``pattern``."""
    return (
        _explode_source_entries(log_df)
        .filter(F.col("source_name").like(pattern))
        .drop("node_id")
    )
