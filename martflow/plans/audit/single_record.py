"""Convert the log to the legacy format (one record per run) for backward compatibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import parse_json_column, build_struct
from martflow.operators.ordered import collect_in_order
from martflow.plans.audit.records import (
    ENDED,
    MODEL_KEY,
    ROW_ID,
    RUN,
    SOURCE_ENTRIES_TYPE,
    STARTED,
    STATUS,
    model_rows,
    latest_job_rows,
    latest_rows,
    run_key,
)

_COUNTED_STATUSES = ("SUCCESS", "FAILED", "SKIPPED", "RUNNING")


def build_run_records(log: DataFrame, results: DataFrame) -> DataFrame:
    """Build one typed record per run with models in start order, counts and sources by model.

    Skipped models have no log row, so they come from ``results``. Use ``payloads.encode`` to
    serialize the records for the legacy reports.
    """
    skipped = results.filter("status = 'skipped'").select(
        run_key(), "model_name", F.lit("SKIPPED").alias(STATUS)
    )
    # Skipped results have null timestamps, so deduplication prefers any log row for the model.
    combined = model_rows(log).unionByName(skipped, allowMissingColumns=True)
    combined = combined.filter("model_name IS NOT NULL")
    models = latest_rows(combined, MODEL_KEY).withColumn(
        "target",
        parse_json_column("destination_obj", "struct<database:string, schema:string>"),
    )
    model_struct = build_struct(
        model_name="model_name",
        database="target.database",
        schema="target.schema",
        status=STATUS,
        start_time=STARTED,
        end_time=ENDED,
        duration_seconds="processing_time_sec",
        error=parse_json_column("error_message_obj", "string", "error_message"),
    )
    sources = F.coalesce(
        parse_json_column("source_obj", SOURCE_ENTRIES_TYPE), F.create_map()
    )
    models_by_run = collect_in_order(
        models,
        [RUN],
        [F.asc_nulls_last(STARTED), "model_name"],
        lists={
            "models": model_struct,
            "sources": F.when(F.isnotnull(ROW_ID), F.struct("model_name", sources)),
        },
        totals={
            name.lower(): F.expr(f"int({STATUS} = '{name}')")
            for name in _COUNTED_STATUSES
        },
        sized_by=combined,
    )
    runs = (
        latest_job_rows(log)
        .join(models_by_run, RUN, "left")
        .fillna(0, [name.lower() for name in _COUNTED_STATUSES])
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("models", "sources")}
        )
    )
    return runs.selectExpr(
        ROW_ID,
        RUN,
        "string(null) AS record_type",
        STATUS,
        "execution_completed_ind",
        "execution_type_name",
        STARTED,
        ENDED,
        "map_from_entries(sources) AS sources_by_model",
        f"""struct(
            if({STATUS} = 'RUNNING', 'RUNNING', 'JOB_COMPLETED') AS current_step,
            struct(bigint(size(models)) AS total, success, failed AS error, running) AS summary,
            models
        ) AS step_execution_obj""",
        """struct(
            bigint(size(models)) AS total_models, success, failed, skipped
        ) AS destination_data_cnt_obj""",
        "insert_tmstp",
        "update_tmstp",
        "deleted_ind",
    )


def summarize_run_records(records: DataFrame) -> DataFrame:
    """Return each record's model counts, ``name=STATUS`` model list and source entry count."""
    statuses_sql = (
        "transform(step_execution_obj.models, m -> concat(m.model_name, '=', m.status))"
    )
    return records.selectExpr(
        RUN,
        STATUS,
        "destination_data_cnt_obj.*",
        f"array_join({statuses_sql}, ',') AS models",
        "aggregate(map_values(sources_by_model), 0L, (n, s) -> n + size(s)) AS source_entries",
    )
