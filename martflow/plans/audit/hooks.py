"""The logging hooks as set-based transforms: each handles the calls of any number of runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import parse_json_column
from martflow.operators.joins import skew_join
from martflow.operators.updates import update_from, update_where
from martflow.plans.audit import values
from martflow.plans.audit.calls import (
    CALL_ORDER,
    filter_hook_calls,
    latest_calls,
    deduplicate_calls,
)
from martflow.plans.audit.records import MODEL_KEY, RUN, latest_model_rows, run_key
from martflow.plans.audit.results import first_errors, status_counts
from martflow.plans.audit.statements import resolve_metrics
from martflow.plans.audit.timeline import Event, pack, unpack_jobs, unpack_models
from martflow.sources.catalog import ROW_COUNT_COLUMNS


@dataclass(frozen=True)
class LogUpdate:
    """An end hook's log update: at most one row of ``changes`` per key, and the values to set."""

    changes: DataFrame
    keys: Sequence[str]
    assignments: values.ColumnValues
    unpack: Callable[[DataFrame], DataFrame]

    def on_stored(self, log: DataFrame) -> DataFrame:
        """Apply the update to stored log rows and return only the matched rows."""
        matched = self.unpack(log.join(self.changes, list(self.keys)))
        # Unpacking re-encodes some characters. Normalize the JSON now so reruns are byte-identical.
        normalized_json = F.get_json_object("step_execution_obj", "$")
        updated = pack(matched.withColumns(self.assignments))
        return updated.withColumn("step_execution_obj", normalized_json)


def _with_run_key(df: DataFrame) -> DataFrame:
    """Add the log's run key. Adding it before a shuffle lets later joins reuse that shuffle."""
    return df.withColumn(RUN, run_key())


def open_jobs(calls: DataFrame) -> DataFrame:
    """Build a RUNNING job row for every run-start call."""
    starts = deduplicate_calls(filter_hook_calls(calls, "run_start"))
    return pack(_with_run_key(starts).withColumns(values.job_started()))


def open_models(calls: DataFrame) -> DataFrame:
    """Build a RUNNING model row for every model-start call with a non-null model name."""
    starts = deduplicate_calls(filter_hook_calls(calls, "model_start", "model_name"))
    return pack(_with_run_key(starts).withColumns(values.model_started()))


def _model_ends(calls: DataFrame) -> DataFrame:
    return latest_calls(_with_run_key(calls), "model_end", MODEL_KEY).selectExpr(
        *MODEL_KEY,
        "called_at AS ended_at",
        "query_id AS end_query_id",
        "model_rows AS built_rows",
    )


def run_ends(calls: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``ended_at`` of each run's latest run-end call."""
    return (
        filter_hook_calls(calls, "run_end")
        .groupBy("run_id")
        .agg(F.max("called_at").alias("ended_at"))
    )


def build_model_end_update(calls: DataFrame, query_history: DataFrame) -> LogUpdate:
    """Build the update that marks ended models SUCCESS. Row counts are 0 without query history."""
    changes = _with_counters(_model_ends(calls), query_history)
    return LogUpdate(changes, MODEL_KEY, values.model_completed(), unpack_models)


def _with_counters(models: DataFrame, query_history: DataFrame) -> DataFrame:
    """Add a ``counters`` struct with the row counts of the statement ``end_query_id``."""
    counters = resolve_metrics(query_history).selectExpr(
        "query_id AS end_query_id",
        f"struct({', '.join(ROW_COUNT_COLUMNS)}) AS counters",
    )
    return skew_join(models, counters, ["end_query_id"], "left")


def failures(calls: DataFrame, results: DataFrame) -> LogUpdate:
    """Build the update that marks failed models FAILED at run end, as their end hook never fires."""
    failed = skew_join(first_errors(results), run_ends(calls), ["run_id"])
    changes = failed.select(run_key(), "model_name", "ended_at", "message")
    return LogUpdate(changes, MODEL_KEY, values.model_failed(), unpack_models)


def build_run_end_update(calls: DataFrame, results: DataFrame) -> LogUpdate:
    """Build the update that closes ended jobs with status and counts (SUCCESS if no results)."""
    run_counts = (
        run_ends(calls).join(status_counts(results), "run_id", "left").fillna(0)
    )
    return LogUpdate(
        _with_run_key(run_counts).drop("run_id"),
        [RUN],
        values.job_closed(),
        unpack_jobs,
    )


def with_row_totals(jobs: DataFrame, models: DataFrame) -> DataFrame:
    """Set each job's ``source_data_cnt`` to the total across its ``models``."""
    totals = models.groupBy(RUN).agg(F.sum("source_data_cnt").alias("total_rows"))
    return update_from(jobs, totals, [RUN], {"source_data_cnt": F.col("total_rows")})


def build_log_from_calls(
    calls: DataFrame, results: DataFrame, query_history: DataFrame
) -> DataFrame:
    """Build the audit log from the calls of all four hooks, with one row per key.

    Only the latest call of each hook is used per key, so arrival order and duplicates do not affect
    the result. Skipped models and end calls without a matching start produce no rows.
    """
    has_ended = F.isnotnull("ended_at")
    builds = _starts_with_ends(calls, "model", MODEL_KEY)
    failed = failures(calls, results).changes.withColumnRenamed("ended_at", "failed_at")
    # Do all joins first to avoid shuffling the JSON payloads.
    models = _with_counters(builds.join(failed, list(MODEL_KEY), "left"), query_history)
    models = models.withColumns(values.model_started())
    models = update_where(models, has_ended, values.model_completed())
    models = models.withColumn("ended_at", F.col("failed_at"))
    models = update_where(models, has_ended, values.model_failed())

    counts = _with_run_key(status_counts(results)).drop("run_id")
    totals = builds.groupBy(RUN).agg(F.sum("built_rows").alias("total_rows"))
    runs = _starts_with_ends(calls, "run", [RUN]).join(totals, RUN, "left")
    runs = runs.join(counts, RUN, "left").fillna(0, counts.drop(RUN).columns)
    jobs = runs.withColumns(
        values.job_started() | {"source_data_cnt": F.col("total_rows")}
    )
    return pack(update_where(jobs, has_ended, values.job_closed())).unionByName(
        pack(models)
    )


def _starts_with_ends(
    calls: DataFrame, hook_prefix: str, keys: Sequence[str]
) -> DataFrame:
    """Pair the latest start of each run or model with its latest end, if any, in a single pass."""
    is_start = f"hook = '{hook_prefix}_start'"
    is_end = f"hook = '{hook_prefix}_end'"
    end_fields = (
        "called_at AS ended_at, query_id AS end_query_id, model_rows AS built_rows"
    )

    def pick_latest(fields: str, condition: str) -> Column:
        order_by = ", ".join(CALL_ORDER)
        return F.expr(
            f"max_by(struct({fields}), if({condition}, struct({order_by}), null))"
        )

    hook_calls = _with_run_key(calls.filter(f"{is_start} OR {is_end}")).dropna(
        subset=list(keys)
    )
    start_fields = ", ".join(hook_calls.drop(*keys).columns)
    paired = hook_calls.groupBy(*keys).agg(
        pick_latest(start_fields, is_start).alias("start"),
        pick_latest(end_fields, is_end).alias("end"),
        F.expr(f"bool_or({is_start}) AS has_started"),
    )
    return paired.filter("has_started").select(*keys, "start.*", "end.*")


def completed_timelines(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Append a completion event to each ended model's timeline and return one row per event."""
    completion = Event("MODEL_COMPLETE", "ended_at", {"query_id": "end_query_id"})
    fields = "step_number:bigint, timestamp:string, step_type:string, title:string, query_id:string"
    return (
        unpack_models(latest_model_rows(log).join(_model_ends(calls), list(MODEL_KEY)))
        .withColumns(completion.extends_timeline())
        .selectExpr(*MODEL_KEY, "concat('[', events, ']') AS timeline")
        .select(
            *MODEL_KEY,
            F.posexplode(parse_json_column("timeline", f"array<struct<{fields}>>")),
        )
        .selectExpr(*MODEL_KEY, "pos + 1L AS event_no", "col.*")
        .withColumnRenamed("timestamp", "event_timestamp")
    )
