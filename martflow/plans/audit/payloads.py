"""Serialize and deserialize the audit log, whose payloads are stored as JSON strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.payloads import (
    inspect_json,
    add_json_members,
    parse_json_column,
)
from martflow.plans.audit.records import (
    LOG_KEY,
    LOG_SCHEMA,
    ROW_ID,
    SOURCE_ENTRIES_TYPE,
    SOURCES_BY_MODEL_TYPE,
)
from martflow.sources.catalog import LOG_PAYLOAD_COLUMNS, ROW_COUNT_COLUMNS

_EXPORT_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EVENT_TYPE = f"""struct<
    step_number:bigint, timestamp:timestamp_ntz, level:string, step_type:string, title:string,
    query_id:string, error_message:string,
    query_result:struct<rows_in_destination:bigint, execution_status:string>,
    metrics:struct<rows_total:bigint, {", ".join(f"{name}:bigint" for name in ROW_COUNT_COLUMNS)}>,
    content:map<string, string>>"""

_NESTED_MODEL_TYPE = """struct<
    model_name:string, database:string, schema:string, status:string, start_time:timestamp_ntz,
    end_time:timestamp_ntz, duration_seconds:bigint, execution_time_seconds:double, error:string>"""

# Each schema is the union of the fields used by JOB, MODEL and legacy rows.
PAYLOAD_TYPES = {
    "source_obj": SOURCE_ENTRIES_TYPE,
    "destination_obj": """struct<
        database:string, schema:string, table:string, materialization:string,
        execution_type:string, full_name:string, target_name:string, target_schema:string>""",
    "process_config_obj": """struct<
        invocation_id:string, project_name:string, target_name:string, dbt_version:string,
        run_started_at:timestamp_ntz, which:string, full_refresh:boolean, target_database:string,
        target_schema:string, warehouse:string, threads:bigint,
        model_name:string, materialization:string, execution_type:string>""",
    "error_message_obj": """struct<
        error_count:bigint, status:string, error_type:string, error_message:string,
        message:string>""",
    "step_execution_obj": f"""struct<
        current_step:string, execution_timeline:array<{_EVENT_TYPE}>, job_status:string,
        total_models:bigint, successful_models:bigint, failed_models:bigint, skipped_models:bigint,
        model_name:string, query_id_start:string, query_id_end:string, status:string,
        summary:struct<total:bigint, success:bigint, error:bigint, running:bigint>,
        models:array<{_NESTED_MODEL_TYPE}>>""",
    "destination_data_cnt_obj": """struct<
        total_models:bigint, success:bigint, failed:bigint, skipped:bigint, completed:bigint,
        running:bigint>""",
}


def decode(log: DataFrame) -> DataFrame:
    """Parse JSON payloads into typed columns so downstream queries can select fields directly.

    The nested sources of legacy rows go in ``sources_by_model``. ``payload_checks`` records
    each payload's JSON shape and, for invalid payloads, the original text.
    """
    legacy_sources = F.when(
        F.isnull("record_type"), parse_json_column("source_obj", SOURCES_BY_MODEL_TYPE)
    )
    inspected = log.withColumns(
        {
            f"_{name}": inspect_json(name, data_type)
            for name, data_type in PAYLOAD_TYPES.items()
        }
    )
    checks_sql = ", ".join(
        f"struct('{name}' AS payload, _{name}.shape AS shape,"
        f" if(_{name}.shape = 'invalid', {name}, null) AS original_text)"
        for name in LOG_PAYLOAD_COLUMNS
    )
    typed_columns = {
        **{name: F.col(f"_{name}.value") for name in LOG_PAYLOAD_COLUMNS},
        "source_obj": F.expr("if(record_type IS NULL, null, _source_obj.value)"),
        "sources_by_model": legacy_sources,
        "payload_checks": F.expr(f"array({checks_sql})"),
    }
    return inspected.withColumns(typed_columns).drop(
        *(f"_{name}" for name in LOG_PAYLOAD_COLUMNS)
    )


def invalid_payloads(decoded: DataFrame) -> DataFrame:
    """Return one row per invalid payload, with its log row's keys and its original text."""
    checks = decoded.select(ROW_ID, *LOG_KEY, F.inline("payload_checks"))
    return checks.filter("shape = 'invalid'").drop("shape")


def shape_counts(decoded: DataFrame) -> DataFrame:
    """Count log rows by record type, payload column and JSON shape."""
    checks = decoded.select("record_type", F.inline("payload_checks"))
    return checks.groupBy("record_type", "payload", "shape").agg(
        F.count("*").alias("row_count")
    )


def encode(decoded: DataFrame) -> DataFrame:
    """Serialize typed payloads back to the JSON strings that the reports read."""
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
    payload_names = [
        name
        for name in (*LOG_PAYLOAD_COLUMNS, "sources_by_model")
        if name in decoded.columns
    ]
    json_columns = {name: F.to_json(name, options) for name in payload_names}
    sources = [
        json_columns.pop(name)
        for name in ("sources_by_model", "source_obj")
        if name in json_columns
    ]
    if sources:
        json_columns["source_obj"] = F.coalesce(*sources)
    return decoded.withColumns(json_columns).drop("sources_by_model", "payload_checks")


def sanitize_payloads(log: DataFrame) -> DataFrame:
    """Prepare an external log for export: null out invalid payloads and strip line breaks."""

    def sanitize_column(name: str) -> Column:
        # Safe to strip: in valid JSON, line breaks only occur as whitespace between tokens.
        return F.when(
            inspect_json(name)["shape"] != "invalid",
            F.regexp_replace(name, "\r|\n", ""),
        )

    return log.withColumns(
        {name: sanitize_column(name) for name in LOG_PAYLOAD_COLUMNS}
    )


def export_json_lines(log: DataFrame, path: str) -> None:
    """Write the log to a new directory as JSON Lines, omitting null columns.

    Payloads are embedded verbatim, so they must come from the hooks or :func:`sanitize_payloads`.
    """
    payload_columns = {name: F.col(name) for name in LOG_PAYLOAD_COLUMNS}
    base_json = F.to_json(
        F.struct(*log.drop(*LOG_PAYLOAD_COLUMNS).columns), _EXPORT_FORMAT
    )
    log.withColumn("document", base_json).select(
        add_json_members("document", **payload_columns)
    ).write.text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines export as a log, keeping JSON null payloads distinct from missing ones."""
    parsed = spark.read.text(path).select(
        F.from_json("value", LOG_SCHEMA, {"mode": "FAILFAST", **_EXPORT_FORMAT}).alias(
            "row"
        ),
        F.json_object_keys("value").alias("present"),
    )
    json_columns = {
        name: F.expr(
            f"if(array_contains(present, '{name}'), coalesce({name}, 'null'), null)"
        )
        for name in LOG_PAYLOAD_COLUMNS
    }
    return parsed.select("row.*", "present").withColumns(json_columns).drop("present")
