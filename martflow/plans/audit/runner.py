"""Run a project's models with audit logging."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.incremental import count_changes
from martflow.plans.audit.records import RUN, RUN_PREFIX, STATUS, latest_model_rows
from martflow.plans.audit.store import AuditLog
from martflow.plans.audit.trail import Build, AuditTrail
from martflow.plans.project import Model, Project

logger = logging.getLogger(__name__)

# Takes a model name and a full-refresh flag, materializes the model and returns its rows.
Builder = Callable[[str, bool], DataFrame]


def run_models(
    project: Project,
    log: AuditLog,
    run_id: str,
    only: Collection[str] | None = None,
    full_refresh: bool = False,
    *,
    load: Callable[[], object] | None = None,
    build: Builder | None = None,
) -> dict[str, str]:
    """Build the project's models, or those in ``only``, and return each model's status.

    A failed model is logged as ``error`` and its downstream models are ``skipped``; all others are
    still built. The job row is closed even if an exception is raised. A killed run leaves RUNNING
    rows that show its progress. Reusing a finished run's ID is rejected to preserve its record.

    Args:
        load: Loads the sources after the job row is written. If it raises, the job fails.
        build: Overrides the project's default model builder.
    """
    unknown_models = set(only or ()) - set(project.models)
    if unknown_models:
        raise ValueError(
            f"Project {project.name} has no models {sorted(unknown_models)}"
        )
    if log.has_finished(run_id):
        raise ValueError(f"Run {run_id} has finished before; a new run needs a new id")
    trail = AuditTrail(project, log, run_id, full_refresh)
    trail.open_job()
    project.expire_inputs()
    results: dict[str, str] = {}
    is_loaded = False
    try:
        if load:
            trail.write()
            load()
        is_loaded = True
        for model in project.models.values():
            if only is not None and model.name not in only:
                continue
            if _is_blocked(project, model, results):
                results[model.name] = "skipped"
                continue
            # Default to an error until the build completes, so that an interrupt fails the job.
            results[model.name] = "error"
            trail.open_model(model)
            try:
                build_result = _build_with_audit(
                    project, model, build or project.build, full_refresh
                )
            except Exception as error:
                logger.error("Model %s failed in run %s: %s", model.name, run_id, error)
                trail.fail_model(model, str(error))
            else:
                results[model.name] = "success"
                trail.complete_model(model, build_result)
    finally:
        trail.close_job(results, other_errors=0 if is_loaded else 1)
    return results


def unfinished_models(
    project: Project, log: AuditLog, run_ids: Sequence[str]
) -> list[str]:
    """Return the project's models that have no logged success in any of the given runs."""
    run_rows = log.read().filter(
        F.col(RUN).isin([RUN_PREFIX + run_id for run_id in run_ids])
    )
    latest_models = latest_model_rows(
        run_rows.filter(F.col("model_name").isin(list(project.models)))
    )
    successful_rows = (
        latest_models.filter(F.col(STATUS) == "SUCCESS").select("model_name").collect()
    )
    successful_models = {row.model_name for row in successful_rows}
    return [name for name in project.models if name not in successful_models]


def restart(
    project: Project, log: AuditLog, run_id: str, previous_run_ids: Sequence[str]
) -> dict[str, str]:
    """Start a new run for the models that failed, were skipped or never ran in previous runs."""
    return run_models(
        project, log, run_id, unfinished_models(project, log, previous_run_ids)
    )


def _is_blocked(project: Project, model: Model, results: Mapping[str, str]) -> bool:
    return any(
        (
            results[parent] != "success"
            if parent in results
            else _is_blocked(project, project.models[parent], results)
        )
        for parent in model.parents
        if isinstance(parent, str)
    )


def _build_with_audit(
    project: Project, model: Model, build: Builder, full_refresh: bool
) -> Build:
    """Build a model under a new statement ID, which also tags its jobs in Spark's event log."""
    statement_id = str(uuid.uuid4())
    project.spark.addTag(statement_id)
    try:
        row_count = build(model.name, full_refresh).count()
        counters = _row_counters(project, model, row_count)
    finally:
        project.spark.removeTag(statement_id)
    return Build(
        statement_id, row_count, {**counters, "rows_produced": sum(counters.values())}
    )


def _row_counters(project: Project, model: Model, row_count: int) -> dict[str, int]:
    """Count the rows inserted, updated and deleted by a model's latest build."""
    if not model.is_stored:
        return {}
    table = project.table(model.name)
    if model.materialization == "table":
        return {"rows_inserted": row_count}
    if not model.merge:
        return {"rows_inserted": table.last_written().count()}
    changes = count_changes(table.last_displaced(), table.last_written(), model.merge)
    return changes.drop("rows_before", "rows_after").first().asDict()
