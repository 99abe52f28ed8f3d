"""Audit log storage: hook call processing, compaction and schema migration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.operators.joins import skew_join
from martflow.operators.rows import sort_into_range_partitions, union_all
from martflow.operators.updates import add_missing_columns, update_where
from martflow.plans.audit import abandoned, hooks
from martflow.plans.audit.calls import filter_hook_calls
from martflow.plans.audit.records import (
    LOG_COLUMNS,
    LOG_KEY,
    LOG_SCHEMA,
    MODEL_KEY,
    ROW_ID,
    RUN,
    RUN_PREFIX,
    STATUS,
    job_rows,
    filter_log,
    latest_job_rows,
    latest_model_rows,
    recency_key,
    run_key,
)
from martflow.plans.audit.values import swap_call_and_row_id
from martflow.session import checkpoint
from martflow.sources.catalog import ROW_COUNT_COLUMNS
from martflow.sources.tables import Table

_MIGRATED_COLUMNS = ("record_type", "model_name", "parent_step_id", *ROW_COUNT_COLUMNS)

# Batch ID that marks a previous log as already imported into the table.
_BOOTSTRAP_BATCH = 1


class AuditLog:
    """The audit log table stored at ``location``.

    Each hook method writes and returns only the rows it inserts or updates. An update applies to
    a key's latest row and replaces all rows for that key. Applying calls is idempotent.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location, LOG_SCHEMA, keys=LOG_KEY)
        # An upsert drops a key's older rows, so applied start calls are tracked separately.
        self._starts = Table(
            spark, f"{location}/_starts", f"{RUN} string, {ROW_ID} bigint", [RUN]
        )

    def read(self) -> DataFrame:
        """Return the current contents of the log."""
        return self.table.read()

    def has_adopted(self) -> bool:
        """Return whether :meth:`adopt` has already imported a previous log."""
        return self.table.holds_batch(_BOOTSTRAP_BATCH)

    def adopt(self, previous_log: DataFrame) -> AuditLog:
        """Import a previous log unchanged, at most once, regardless of any existing rows."""
        if not self.has_adopted():
            self.table.append(
                sort_into_range_partitions(previous_log, LOG_KEY), _BOOTSTRAP_BATCH
            )
        return self

    def has_finished(self, run_id: str) -> bool:
        """Return whether the log contains a closed job row for the run."""
        return (
            self.table.exists()
            and not filter_log(self._closed_jobs(), run_id).isEmpty()
        )

    def unused_run_id(self, run_id: str) -> str:
        """Return ``run_id``, adding the next suffix (``_2``, ``_3``, ...) if that run finished."""
        if not self.has_finished(run_id):
            return run_id
        prefix = f"{RUN_PREFIX}{run_id}_"
        reruns = self._closed_jobs().filter(F.col(RUN).startswith(prefix))
        (max_suffix,) = reruns.selectExpr(
            f"max(try_cast(substr({RUN}, {len(prefix) + 1}) AS int))"
        ).head()
        return f"{run_id}_{max(max_suffix or 1, 1) + 1}"

    def open_jobs(self, calls: DataFrame) -> DataFrame:
        """Apply the run-start hook."""
        return self._append(calls, hooks.open_jobs)

    def open_models(self, calls: DataFrame) -> DataFrame:
        """Apply the model-start hook."""
        return self._append(calls, hooks.open_models)

    def complete_models(self, calls: DataFrame, history: DataFrame) -> DataFrame:
        """Apply the model-end hook."""
        models = latest_model_rows(self._runs_with(calls, "model_end"))
        return self._upsert(
            hooks.build_model_end_update(calls, history).on_stored(models)
        )

    def fail_models(self, calls: DataFrame, results: DataFrame) -> DataFrame:
        """Apply the run-end hook to failed models."""
        update = hooks.failures(calls, results)
        failures = checkpoint(update.changes)
        models = latest_model_rows(self.table.read_for(failures.select(*MODEL_KEY)))
        return self._upsert(replace(update, changes=failures).on_stored(models))

    def close_jobs(self, calls: DataFrame, results: DataFrame) -> DataFrame:
        """Apply the run-end hook to each job, setting its row count to the sum over its models."""
        run_rows = self._runs_with(calls, "run_end")
        closed_jobs = hooks.build_run_end_update(calls, results).on_stored(
            latest_job_rows(run_rows)
        )
        return self._upsert(
            hooks.with_row_totals(closed_jobs, latest_model_rows(run_rows))
        )

    def apply_calls(
        self, calls: DataFrame, results: DataFrame, history: DataFrame
    ) -> None:
        """Apply the calls for all four hooks in execution order."""
        self._append(calls, hooks.open_jobs, hooks.open_models)
        self.complete_models(calls, history)
        self.fail_models(calls, results)
        self.close_jobs(calls, results)

    def close_abandoned(
        self, calls: DataFrame, checked_at: datetime, idle_timeout: timedelta
    ) -> DataFrame:
        """Mark RUNNING rows of killed runs as failed and return those closed at ``checked_at``."""
        running = self.read().filter(F.col(STATUS) == "RUNNING")
        candidates = checkpoint(self.table.read_for(running.select(RUN)))
        closed = checkpoint(
            abandoned.fail_abandoned_rows(candidates, calls, checked_at, idle_timeout)
        )
        if not closed.isEmpty():
            # An upsert replaces all rows for a key, so include the older rows to preserve them.
            matched = skew_join(
                candidates, closed, LOG_KEY, "left_semi", match_nulls=True
            )
            self.table.upsert(
                closed.unionByName(matched.join(closed, ROW_ID, "left_anti"))
            )
        return abandoned.get_rows_closed_at(self.read(), checked_at)

    def _closed_jobs(self) -> DataFrame:
        return job_rows(self.table.read_unmerged()).filter(F.col(STATUS) != "RUNNING")

    def _runs_with(self, calls: DataFrame, hook: str) -> DataFrame:
        return self.table.read_for(filter_hook_calls(calls, hook).select(run_key()))

    def _append(
        self, calls: DataFrame, *start_hooks: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append rows for start calls that have not been applied yet, regardless of timestamp.

        Only IDs are compared. Payloads are built after the joins, so they are never shuffled.
        """

        def build_start_rows(hook_calls: DataFrame) -> DataFrame:
            return union_all(start_hook(hook_calls) for start_hook in start_hooks)

        if not self.table.exists():
            appended = self.table.append(build_start_rows(calls)).last_written()
            self._starts.append(appended)
            return appended
        join_keys = [RUN, ROW_ID]
        starts = checkpoint(build_start_rows(calls).select(*join_keys))
        tracked_starts, logged_starts = (
            table.read_for(starts.select(RUN)).select(*join_keys)
            for table in (self._starts, self.table)
        )
        # A start can be logged but not tracked, e.g. after a crash between the two writes.
        applied_starts = starts.join(
            tracked_starts.union(logged_starts), join_keys, "left_semi"
        )
        applied_calls = applied_starts.select(
            swap_call_and_row_id(ROW_ID).alias("call_id")
        )
        appended = self.table.append(
            build_start_rows(calls.join(applied_calls, "call_id", "left_anti"))
        )
        self._starts.append(starts.join(tracked_starts, join_keys, "left_anti"))
        return appended.last_written()

    def _upsert(self, updates: DataFrame) -> DataFrame:
        return self.table.upsert(updates).last_written()


def compact(log: DataFrame) -> DataFrame:
    """Keep the latest row per key and record the key's original row count in ``key_rows``."""
    non_key_struct = F.struct(*(name for name in log.columns if name not in LOG_KEY))
    return (
        log.groupBy(*LOG_KEY)
        .agg(
            F.max_by(non_key_struct, recency_key()).alias("newest"),
            F.count("*").alias("key_rows"),
        )
        .select(*LOG_KEY, "newest.*", "key_rows")
    )


def migrate(log: DataFrame) -> DataFrame:
    """Migrate to the current schema: add missing columns and convert legacy rows to JOB rows."""
    columns_ddl = ", ".join(f"{name} {LOG_COLUMNS[name]}" for name in _MIGRATED_COLUMNS)
    return update_where(
        add_missing_columns(log, StructType.fromDDL(columns_ddl)),
        F.isnull("record_type"),
        {"record_type": F.lit("JOB"), "model_name": F.lit(None)},
    )
