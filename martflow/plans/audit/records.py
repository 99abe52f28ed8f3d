"""Audit log schema, row filters and deduplication helpers.

The log has two schema versions. Current rows have record type JOB or MODEL. Legacy rows have a
null record type and each represents an entire run, with the models nested in its payloads.
Uniqueness of the logical key is not enforced, so a key can have multiple rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.rows import latest_per_key
from martflow.sources.catalog import EXECUTION_LOG

ROW_ID = "process_execution_log_sk"
RUN = "process_step_id"
STATUS = "execution_status_name"
STARTED = "execution_start_tmstp"
ENDED = "execution_end_tmstp"

LOG_KEY = (RUN, "record_type", "model_name")
MODEL_KEY = (RUN, "model_name")
LOG_COLUMNS = {**EXECUTION_LOG.columns, "parent_step_id": "string"}
LOG_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LOG_COLUMNS.items())

# Persisted values that downstream consumers of the log depend on.
RUN_PREFIX = "JOB_"
JOB_EXECUTION_TYPE = "DBT_JOB_RUN"

SOURCE_ENTRIES_TYPE = "map<string, struct<type:string, name:string, node_id:string>>"
SOURCES_BY_MODEL_TYPE = f"map<string, {SOURCE_ENTRIES_TYPE}>"


def run_key() -> Column:
    """Build the log's run key by prefixing the ``run_id`` column."""
    return F.expr(f"concat('{RUN_PREFIX}', run_id) AS {RUN}")


def recency_key() -> Column:
    """Return a sort key that orders rows from oldest to newest, breaking ties by row ID."""
    return F.expr(
        f"struct(coalesce(update_tmstp, insert_tmstp), insert_tmstp, {ROW_ID})"
    )


def latest_rows(log: DataFrame, keys: Sequence[str] = LOG_KEY) -> DataFrame:
    """Return the latest row for each key."""
    return latest_per_key(log, keys, [recency_key()])


def job_rows(log: DataFrame) -> DataFrame:
    """Return all JOB rows."""
    return log.filter("record_type = 'JOB'")


def model_rows(log: DataFrame) -> DataFrame:
    """Return all MODEL rows."""
    return log.filter("record_type = 'MODEL'")


def current_rows(log: DataFrame) -> DataFrame:
    """Return all JOB and MODEL rows."""
    return log.filter("record_type IN ('JOB', 'MODEL')")


def legacy_rows(log: DataFrame) -> DataFrame:
    """Return all rows in the legacy format (one record per run)."""
    return log.filter("record_type IS NULL")


def latest_job_rows(log: DataFrame) -> DataFrame:
    """Return the latest JOB row per run."""
    return latest_rows(job_rows(log), [RUN])


def latest_model_rows(log: DataFrame) -> DataFrame:
    """Return the latest MODEL row per run and model name, grouping null names together."""
    return latest_rows(model_rows(log), MODEL_KEY)


def filter_log(
    log: DataFrame, run_id: str | None = None, model: str | None = None
) -> DataFrame:
    """Filter the log by run, model or both. The predicates are pushed down to the scan."""
    if run_id is not None:
        log = log.filter(F.col(RUN) == RUN_PREFIX + run_id)
    if model is not None:
        log = log.filter(F.col("model_name") == model)
    return log
