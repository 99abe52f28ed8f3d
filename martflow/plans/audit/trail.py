"""Write audit log rows for a run in progress."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.functions.payloads import build_struct
from martflow.functions.times import time_literal, utc_now
from martflow.operators.rows import literal_rows, union_all
from martflow.plans.audit import values
from martflow.plans.audit.records import RUN, RUN_PREFIX
from martflow.plans.audit.store import AuditLog
from martflow.plans.audit.timeline import pack
from martflow.plans.project import Model, Project
from martflow.sources.catalog import HOOK_CALLS, ROW_COUNT_COLUMNS

_MICROSECOND = timedelta(microseconds=1)


class Build(NamedTuple):
    """The result of a model build: statement ID, row count (``size``) and applicable counters."""

    statement_id: str
    size: int
    counters: Mapping[str, int]


class AuditTrail:
    """Audit log writer for one run, using the same column expressions as recorded hook calls.

    Rows are buffered, then flushed before each build and at the end of the run. No work happens
    between one model's end and the next one's start, so those two rows are batched in one write.
    """

    def __init__(
        self, project: Project, log: AuditLog, run_id: str, full_refresh: bool
    ) -> None:
        self._project = project
        self._log = log
        self._call_schema = StructType.fromDDL(f"{HOOK_CALLS.schema}, {RUN} string")
        self._run = {
            "run_id": run_id,
            RUN: RUN_PREFIX + run_id,
            "project_name": project.name,
            "full_refresh": full_refresh,
            "target_database": project.spark.catalog.currentCatalog(),
            "target_schema": project.name,
        }
        self._clock = datetime.min
        self._builds: list[Build] = []
        # Both dicts are keyed by model name, with ``None`` for the job row.
        self._opened: dict[str | None, DataFrame] = {}
        self._unwritten: dict[str | None, DataFrame] = {}

    def open_job(self) -> None:
        """Buffer a RUNNING row for the job."""
        settings = {
            "target_name": self._project.folder,
            "which": "run",
            "warehouse": self._project.spark.conf.get("spark.app.id"),
            "threads": 1,
        }
        self._open(None, values.job_started(), run_settings=settings)

    def open_model(self, model: Model) -> None:
        """Write a RUNNING row for the model."""
        self._open(
            model.name,
            values.model_started(),
            target_table=model.name,
            materialization=model.materialization,
            depends_on=[self._project.node_id(parent) for parent in model.parents],
            query_id=self._builds[-1].statement_id if self._builds else None,
        )
        self.write()

    def complete_model(self, model: Model, build: Build) -> None:
        """Buffer a SUCCESS row for the model."""
        self._builds.append(build)
        self._end(
            model.name,
            values.model_completed(),
            end_query_id=F.lit(build.statement_id),
            built_rows=F.lit(build.size).cast("bigint"),
            counters=build_struct(
                **{
                    name: F.lit(build.counters.get(name, 0))
                    for name in ROW_COUNT_COLUMNS
                }
            ),
        )

    def fail_model(self, model: Model, message: str) -> None:
        """Buffer a FAILED row for the model."""
        self._end(model.name, values.model_failed(), message=F.lit(message))

    def close_job(self, results: Mapping[str, str], other_errors: int = 0) -> None:
        """Write the final job row from the model results and the count of non-model errors."""
        status_counts = Counter(results.values())
        row_counts = [build.size for build in self._builds]
        self._end(
            None,
            values.job_closed(),
            source_data_cnt=F.lit(sum(row_counts) if row_counts else None).cast(
                "bigint"
            ),
            total_count=F.lit(len(results)),
            success_count=F.lit(status_counts["success"]),
            error_count=F.lit(status_counts["error"] + other_errors),
            skip_count=F.lit(status_counts["skipped"]),
        )
        self.write()

    def write(self) -> None:
        """Upsert the buffered rows into the log and clear the buffer."""
        self._log.table.upsert(
            union_all(map(pack, self._unwritten.values())).coalesce(1)
        )
        self._unwritten.clear()

    def _open(
        self, name: str | None, assignments: values.ColumnValues, **call_fields: object
    ) -> None:
        now = self._now()
        call_id = (now - datetime(1970, 1, 1)) // _MICROSECOND
        call_fields |= {
            **self._run,
            "call_id": call_id,
            "called_at": now,
            "model_name": name,
        }
        start_row = literal_rows(
            self._project.spark, [call_fields], self._call_schema
        ).withColumns(assignments)
        self._opened[name] = self._unwritten[name] = start_row

    def _end(
        self,
        name: str | None,
        assignments: values.ColumnValues,
        **result_columns: Column,
    ) -> None:
        end_row = self._opened[name].withColumns(
            {"ended_at": time_literal(self._now()), **result_columns}
        )
        self._unwritten[name] = end_row.withColumns(assignments)

    def _now(self) -> datetime:
        """Return a strictly increasing UTC timestamp so that row ordering is deterministic."""
        self._clock = max(utc_now(), self._clock + _MICROSECOND)
        return self._clock
