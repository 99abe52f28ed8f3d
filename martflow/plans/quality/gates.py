"""Write-audit-publish quality gates: test a rebuilt table before replacing the published one."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.rows import literal_rows
from martflow.plans.audit.runner import run_models
from martflow.plans.audit.store import AuditLog
from martflow.plans.project import Project
from martflow.plans.quality.suite import DataTest, not_null, run_tests, unique
from martflow.sources.tables import Table

logger = logging.getLogger(__name__)

OnFailure = Literal["warn", "enforce"]

_RELEASE_SCHEMA = """run_id string, model_name string, rows_before bigint, rows_built bigint,
    tests array<struct<test_name:string, column_name:string, failures:bigint, status:string>>,
    outcome string, rows_after bigint, published_total bigint"""


class QualityGateError(Exception):
    """Raised when a candidate table fails its tests and is not published."""


@dataclass(frozen=True)
class QualityGate:
    """The ``tests`` that a table model must pass, and the column summed as its control total."""

    model: str
    tests: Sequence[DataTest]
    control_total: str

    @classmethod
    def on_key(cls, model: str, key: str, control_total: str) -> QualityGate:
        """Create a gate that requires ``key`` to be non-null and unique."""
        return cls(model, (not_null(model, key), unique(model, key)), control_total)


def release(
    project: Project,
    audit_log: AuditLog,
    run_id: str,
    gates: Sequence[QualityGate],
    on_failure: OnFailure = "enforce",
    only: Collection[str] | None = None,
) -> DataFrame:
    """Build the project in a logged run, testing gated tables before publishing them.

    Each candidate is staged next to its target table and retained for inspection. Depending on
    ``on_failure``, a failing candidate is published with a warning (``warned``) or blocked
    (``held``). A blocked model is logged as failed, and models that do not depend on it still run.

    Gate results are appended to a table next to the audit log. Returns the results of this run.
    """
    if on_failure not in ("warn", "enforce"):
        raise ValueError(f"on_failure must be warn or enforce, not {on_failure!r}")
    spark = project.spark
    gates_by_model = {gate.model: gate for gate in gates}
    releases = Table(
        spark, f"{audit_log.table.location}_releases", _RELEASE_SCHEMA, keys=["run_id"]
    )

    def build_with_gate(name: str, full_refresh: bool) -> DataFrame:
        if name not in gates_by_model:
            return project.build(name, full_refresh)
        gate_result = {
            "run_id": run_id,
            **_test_and_publish(project, gates_by_model[name], on_failure),
        }
        releases.append(literal_rows(spark, [gate_result], releases.schema))
        if gate_result["outcome"] == "held":
            raise QualityGateError(
                f"{name} failed its tests and keeps its earlier version"
            )
        return project.ref(name)

    run_models(project, audit_log, run_id, only, build=build_with_gate)
    return releases.read().filter(F.col("run_id") == run_id)


def _test_and_publish(
    project: Project, gate: QualityGate, on_failure: OnFailure
) -> dict[str, object]:
    target_table = project.table(gate.model)

    def get_count_and_total() -> tuple[int, int]:
        total_expr = f"bigint(coalesce(sum({gate.control_total}), 0))"
        if not target_table.exists():
            return 0, 0
        return target_table.read().selectExpr("count(*)", total_expr).first()

    staging_table = Table(project.spark, f"{target_table.location}_candidate")
    candidate_df = staging_table.replace(project.select(gate.model)).read()
    test_results = run_tests(
        lambda name: candidate_df if name == gate.model else project.ref(name),
        gate.tests,
    ).collect()
    outcome, (rows_before, _) = "published", get_count_and_total()
    if any(result.status != "pass" for result in test_results):
        outcome = "warned" if on_failure == "warn" else "held"
        logger.warning(
            "The candidate for %s failed its tests: %s", gate.model, test_results
        )
    if outcome != "held":
        project.materialize(gate.model, candidate_df, full_refresh=True)
    rows_after, published_total = get_count_and_total()
    return {
        "model_name": gate.model,
        "rows_before": rows_before,
        "rows_built": candidate_df.count(),
        "tests": [result.asDict() for result in test_results],
        "outcome": outcome,
        "rows_after": rows_after,
        "published_total": published_total,
    }
