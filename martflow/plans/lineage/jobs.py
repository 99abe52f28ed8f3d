"""Jobs that analyse recorded lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.lineage import changes, graph
from martflow.sources.catalog import HOOK_CALLS, QUERY_HISTORY, RUN_RESULTS


def lineage_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's ancestors across all runs, with their distance in hops."""
    return graph.find_ancestors(HOOK_CALLS.read(spark, data_dir))


def source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models and projects that a late or broken source table would affect."""
    return graph.compute_source_impact(HOOK_CALLS.read(spark, data_dir))


def model_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's depth in the current graph and detect circular dependencies."""
    return graph.compute_build_levels(HOOK_CALLS.read(spark, data_dir))


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's critical path: the longest-running chain of dependent models."""
    return graph.find_critical_paths(HOOK_CALLS.read(spark, data_dir))


def skipped_model_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each skipped model to the upstream failures that caused the skip."""
    return graph.find_skip_causes(
        RUN_RESULTS.read(spark, data_dir), HOOK_CALLS.read(spark, data_dir)
    )


def lineage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each model's direct dependencies were added or removed."""
    return changes.detect_parent_changes(HOOK_CALLS.read(spark, data_dir))


def row_count_drift(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    """Flag builds whose row count changed by more than ``factor`` since the previous build."""
    return changes.row_count_drift(HOOK_CALLS.read(spark, data_dir), factor)


def undeclared_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hard-coded table references in models that are missing from the recorded lineage."""
    calls = HOOK_CALLS.read(spark, data_dir)
    history = QUERY_HISTORY.read_spread(spark, data_dir)
    return changes.find_undeclared_tables(calls, history)
