"""Reports on JOB and MODEL audit records. Duplicate keys are included unless stated otherwise.

Each report covers all runs in the input log. Use ``records.filter_log`` to select a run or model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.payloads import parse_json_column
from martflow.operators.joins import fan_out_join, skew_join
from martflow.operators.ordered import (
    collect_in_order,
    with_global_row_number,
    with_group_row_number,
    with_running_values,
)
from martflow.plans.audit.records import (
    ENDED,
    LOG_KEY,
    MODEL_KEY,
    ROW_ID,
    RUN,
    SOURCE_ENTRIES_TYPE,
    STARTED,
    STATUS,
    current_rows,
    job_rows,
    legacy_rows,
    model_rows,
    latest_model_rows,
)
from martflow.plans.audit.results import UNKNOWN_ERROR, UNKNOWN_MODEL
from martflow.plans.audit.timeline import explode_events

_BUILD_COLUMNS = (
    STATUS,
    "execution_type_name",
    STARTED,
    ENDED,
    "source_data_cnt AS row_count",
)


def get_audit_trail(log: DataFrame) -> DataFrame:
    """Return each record's status, row count, timestamps and parent names in declared order."""
    sorted_sources_sql = """array_sort(transform(
        map_entries(sources), e -> struct(try_cast(substring_index(e.key, '_', -1) AS int), e.value)
    ))"""
    return log.withColumn(
        "sources", parse_json_column("source_obj", SOURCE_ENTRIES_TYPE)
    ).selectExpr(
        *LOG_KEY,
        STATUS,
        "execution_completed_ind",
        "execution_type_name",
        "source_data_cnt",
        f"array_join({sorted_sources_sql}.value.name, ',') AS parents",
        STARTED,
        ENDED,
    )


def get_run_outcomes(log: DataFrame) -> DataFrame:
    """Return each record's status, with model errors and a job's total and skipped model counts."""
    model_counts = parse_json_column(
        "step_execution_obj", "struct<total_models:bigint, skipped_models:bigint>"
    )
    error_message = parse_json_column("error_message_obj", "string", "error_message")
    return log.withColumns(
        {"counts": model_counts, "error_message": error_message}
    ).select(*LOG_KEY, STATUS, "error_message", "source_data_cnt", "counts.*")


def summarize_runs(log: DataFrame) -> DataFrame:
    """Count records by status, rows built, dependencies and timeline events for each run.

    Supports both the current and legacy log formats.
    """
    is_model = F.col("record_type") == "MODEL"
    dependency_count = F.array_size(
        F.map_keys(parse_json_column("source_obj", "map<string, string>"))
    )
    event_count = F.array_size(
        parse_json_column("step_execution_obj", "array<struct<>>", "execution_timeline")
    )
    return log.groupBy(RUN).agg(
        F.count("*").alias("records"),
        F.count_if(is_model).alias("model_records"),
        F.count_if(F.col(STATUS) == "FAILED").alias("failed_records"),
        F.count_if(F.col(STATUS) == "RUNNING").alias("running_records"),
        F.sum(F.when(is_model, F.col("source_data_cnt"))).alias("total_rows"),
        F.coalesce(F.sum(F.when(is_model, dependency_count)), F.lit(0)).alias(
            "dependencies"
        ),
        F.coalesce(F.sum(event_count), F.lit(0)).alias("timeline_events"),
    )


def job_records(log: DataFrame) -> DataFrame:
    """Number each run's records by start time, once with JOB rows first and once with them last."""
    records = numbered = current_rows(log).selectExpr(ROW_ID, *LOG_KEY, *_BUILD_COLUMNS)
    for position_col, direction in (
        ("job_first_position", F.asc),
        ("models_first_position", F.desc),
    ):
        order_by = [direction("record_type"), STARTED, ROW_ID]
        numbered = with_group_row_number(
            numbered, [RUN], order_by, position_col, sized_by=records
        )
    return numbered


def get_job_models(log: DataFrame) -> DataFrame:
    """Return each run's models, numbered by start time, with their row count and destination."""
    models = model_rows(log).selectExpr(
        ROW_ID, *MODEL_KEY, *_BUILD_COLUMNS, "destination_obj"
    )
    target = parse_json_column(
        "destination_obj", "struct<database:string, schema:string, table:string>"
    )
    numbered = with_group_row_number(models, [RUN], [STARTED, ROW_ID], "run_position")
    return numbered.withColumn("target", target).selectExpr(
        *models.drop("destination_obj").columns,
        "target.database AS database_name",
        "target.schema AS schema_name",
        "target.table AS table_name",
        "run_position",
    )


def job_summary(log: DataFrame) -> DataFrame:
    """Return each job's status, timestamps, total rows and model counts as logged."""
    step_schema = """struct<job_status:string, total_models:bigint, successful_models:bigint,
        failed_models:bigint>"""
    return (
        job_rows(log)
        .withColumn("step", parse_json_column("step_execution_obj", step_schema))
        .selectExpr(
            ROW_ID,
            RUN,
            STATUS,
            STARTED,
            ENDED,
            "source_data_cnt AS total_rows",
            "step.job_status",
            "step.total_models",
            "step.successful_models AS successful",
            "step.failed_models AS failed",
        )
    )


def job_with_models(log: DataFrame) -> DataFrame:
    """Left join jobs to their models, keeping one row for a job with no models."""
    jobs = job_rows(log).selectExpr(
        f"{ROW_ID} AS job_sk",
        f"{RUN} AS job_id",
        f"{STATUS} AS job_status",
        f"{STARTED} AS job_start",
        f"{ENDED} AS job_end",
    )
    models = model_rows(log).selectExpr(
        f"{ROW_ID} AS model_sk",
        f"{RUN} AS job_id",
        "model_name",
        f"{STATUS} AS model_status",
        "source_data_cnt AS model_row_count",
        "execution_type_name AS execution_type",
    )
    joined = fan_out_join(jobs, models, ["job_id"])
    key_cols = ["job_sk", "model_sk"]
    return joined.select(*key_cols, *joined.drop(*key_cols).columns)


def failed_models(log: DataFrame) -> DataFrame:
    """Return failed models across all runs with their table and error, numbered newest first."""
    error = parse_json_column(
        "error_message_obj", "struct<error_type:string, error_message:string>"
    )
    table_name = parse_json_column("destination_obj", "string", "full_name")
    failed = (
        model_rows(log)
        .filter(f"{STATUS} = 'FAILED'")
        .withColumns({"job_id": F.col(RUN), "table_name": table_name, "error": error})
        .select(ROW_ID, "job_id", "model_name", STARTED, ENDED, "table_name", "error.*")
    )
    return with_global_row_number(failed, [F.desc(STARTED), ROW_ID], "list_position")


def model_sources(log: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return each model's direct lineage, with one row per ``source_obj`` entry.

    Log columns listed in ``passthrough_cols`` are appended to the output.
    """
    source_entries = F.explode(parse_json_column("source_obj", SOURCE_ENTRIES_TYPE))
    return (
        model_rows(log)
        .select(ROW_ID, *MODEL_KEY, *passthrough_cols, source_entries)
        .selectExpr(
            ROW_ID,
            *MODEL_KEY,
            "key AS source_key",
            "value.type AS source_type",
            "value.name AS source_name",
            "value.node_id",
            *passthrough_cols,
        )
    )


def count_dependencies_by_type(log: DataFrame) -> DataFrame:
    """Count each run's dependencies by type, ranked by descending count."""
    counts = (
        model_sources(log)
        .groupBy(RUN, F.col("source_type").alias("dependency_type"))
        .agg(F.count("*").alias("dependency_count"))
    )
    # Aggregation leaves one row per run and type, so window partitions are small for any run.
    rank_window = Window.partitionBy(RUN).orderBy(
        F.desc("dependency_count"), F.asc_nulls_last("dependency_type")
    )
    return counts.withColumn(
        "run_position", F.row_number().over(rank_window).cast("bigint")
    )


def find_dependents_by_parent_type(log: DataFrame, *parent_types: str) -> DataFrame:
    """Return one row per model and direct parent whose type is in ``parent_types``."""
    return (
        model_sources(log)
        .filter(F.col("source_type").isin(*parent_types))
        .withColumnsRenamed(
            {"source_type": "dependency_type", "source_name": "dependency_name"}
        )
        .drop("node_id")
    )


def get_model_timeline(log: DataFrame) -> DataFrame:
    """Explode each model's timeline into one row per event."""
    event_fields = """step_number:bigint, timestamp:string, step_type:string, title:string,
        query_id:string, query_result:struct<rows_in_destination:bigint, execution_status:string>"""
    return (
        model_rows(log)
        .select(ROW_ID, *MODEL_KEY, explode_events(event_fields))
        .selectExpr(
            ROW_ID,
            *MODEL_KEY,
            "place + 1L AS event_no",
            "event.step_number",
            "event.timestamp AS event_timestamp",
            "event.step_type",
            "event.title",
            "event.query_id",
            "event.query_result.*",
        )
    )


def job_timeline(log: DataFrame) -> DataFrame:
    """Number each run's job and model events in chronological order.

    When timestamps tie, JOB_START sorts first and JOB_COMPLETE sorts last.
    """
    event_fields = "timestamp:string, level:string, step_type:string, title:string"
    events = (
        current_rows(log)
        .select(RUN, ROW_ID, "model_name", explode_events(event_fields))
        .select(RUN, ROW_ID, "model_name", "place", "event.*")
        .withColumnsRenamed({"timestamp": "event_timestamp", "level": "event_level"})
    )
    phase = F.expr(
        "CASE step_type WHEN 'JOB_START' THEN 0 WHEN 'JOB_COMPLETE' THEN 2 ELSE 1 END"
    )
    order_by = [F.asc_nulls_last("event_timestamp"), phase, ROW_ID, "place"]
    return with_group_row_number(
        events, [RUN], order_by, "event_no", sized_by=current_rows(log)
    ).select(RUN, "event_no", *events.drop(RUN, "place").columns)


def run_progress(log: DataFrame) -> DataFrame:
    """Count each run's started, completed, failed and running models after every event."""
    events = (
        latest_model_rows(log)
        .selectExpr(
            *MODEL_KEY,
            ROW_ID,
            f"""stack(2,
                'started', {STARTED},
                CASE {STATUS} WHEN 'SUCCESS' THEN 'completed' WHEN 'FAILED' THEN 'failed' END,
                {ENDED}
            ) AS (event_type, event_time)""",
        )
        .dropna(subset=["event_type", "event_time"])
    )
    event_by_counter = {
        "total_models": "started",
        "completed": "completed",
        "failed": "failed",
    }
    increments = {
        name: F.expr(f"int(event_type = '{event}')")
        for name, event in event_by_counter.items()
    }
    running_totals = with_running_values(
        events,
        [RUN],
        ["event_time", F.expr("event_type != 'started'"), ROW_ID],
        totals=increments,
        sized_by=model_rows(log),
    )
    return running_totals.selectExpr(
        RUN,
        "total_models + completed + failed AS event_no",
        "model_name",
        "event_type",
        "event_time",
        *event_by_counter,
        "total_models - completed - failed AS running",
    )


def summarize_rows_affected(log: DataFrame) -> DataFrame:
    """Return insert, update and delete counts for each latest model record, with run totals."""
    change_types = ("inserted", "updated", "deleted")
    models = latest_model_rows(log).selectExpr(
        *MODEL_KEY,
        *(f"coalesce(rows_{change}, 0) AS rows_{change}" for change in change_types),
    )
    sum_exprs = (
        F.sum(f"rows_{change}").alias(f"run_{change}") for change in change_types
    )
    return skew_join(models, models.groupBy(RUN).agg(*sum_exprs), [RUN])


def summarize_job_errors(log: DataFrame) -> DataFrame:
    """Return the error count, first failed model and error text for each run with failed models.

    The text has one line per error, ordered by model start time.
    """
    error_message = parse_json_column("error_message_obj", "string", "error_message")
    error_line = F.concat_ws(
        ": ",
        F.coalesce("model_name", F.lit(UNKNOWN_MODEL)),
        F.coalesce(error_message, F.lit(UNKNOWN_ERROR)),
    )
    is_failed = f"{STATUS} = 'FAILED'"
    failed = latest_model_rows(log).filter(is_failed)
    errors = failed.select(*MODEL_KEY, STARTED, ROW_ID, error_line.alias("line"))
    errors_by_run = collect_in_order(
        errors,
        [RUN],
        [STARTED, ROW_ID],
        lists={"errors": F.struct("model_name", "line")},
        totals={"error_count": F.lit(1)},
        sized_by=model_rows(log).filter(is_failed),
    )
    return errors_by_run.selectExpr(
        RUN,
        "error_count",
        "errors[0].model_name AS first_failed_model",
        r"array_join(errors.line, '\n') AS errors",
    )


def summarize_model_health(log: DataFrame) -> DataFrame:
    """Aggregate attempts, failure rate and successful build durations by model and month.

    Supports both the current and legacy log formats.
    """
    month = F.trunc(F.col(STARTED).cast("date"), "month").alias("run_month")
    models_schema = (
        "array<struct<model_name:string, status:string, duration_seconds:bigint>>"
    )
    attempts = (
        legacy_rows(log)
        .select(
            month,
            F.inline(parse_json_column("step_execution_obj", models_schema, "models")),
        )
        .union(
            model_rows(log).select(month, "model_name", STATUS, "processing_time_sec")
        )
        .filter("model_name IS NOT NULL AND status IN ('SUCCESS', 'FAILED')")
    )
    return attempts.groupBy("model_name", "run_month").agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(status = 'FAILED') AS failures"),
        F.expr("count_if(status = 'FAILED') / count(*) AS failure_rate"),
        F.expr(
            "avg(duration_seconds) FILTER (WHERE status = 'SUCCESS') AS mean_seconds"
        ),
        F.expr(
            "max(duration_seconds) FILTER (WHERE status = 'SUCCESS') AS max_seconds"
        ),
    )


def estimate_build_time_percentiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations of successful builds by execution type.

    Durations are in seconds, and percentiles have a rank error of at most 0.01%.
    """
    duration_col = "processing_time_sec"
    return (
        model_rows(log)
        .filter(f"{STATUS} = 'SUCCESS' AND {duration_col} IS NOT NULL")
        .groupBy("execution_type_name")
        .agg(
            F.expr("count(*) AS build_count"),
            F.expr(
                f"percentile_approx({duration_col}, array(0.5, 0.95, 0.99), 10000) AS quantiles"
            ),
            F.expr(f"max({duration_col}) AS max_seconds"),
        )
        .selectExpr(
            "execution_type_name",
            "build_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )
