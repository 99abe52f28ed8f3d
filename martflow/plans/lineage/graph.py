"""Transitive dependency analysis on the lineage graph.

Parents change over time and projects depend on each other, so the recorded graph can have cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import micros_between
from martflow.operators.graph import longest_paths, shortest_paths
from martflow.operators.joins import skew_join
from martflow.plans.audit.calls import filter_hook_calls, finished_builds, latest_calls
from martflow.session import checkpoint


def get_recorded_edges(calls: DataFrame) -> DataFrame:
    """Return the distinct (``node_id``, ``parent_id``) edges declared across all runs."""
    starts = filter_hook_calls(calls, "model_start", "node_id")
    return (
        starts.selectExpr("node_id", "explode(depends_on) AS parent_id")
        .dropna()
        .distinct()
    )


def get_current_models(calls: DataFrame) -> DataFrame:
    """Return each model's project and distinct ``parents`` from its latest start listing them."""
    return latest_calls(calls, "model_start", ["node_id"], "depends_on").selectExpr(
        "node_id", "project_name", "array_except(depends_on, array(null)) AS parents"
    )


def find_ancestors(calls: DataFrame) -> DataFrame:
    """Return each model's ancestors across all runs, with the shortest distance in ``hops``."""
    paths = shortest_paths(get_recorded_edges(calls).toDF("origin", "target"))
    return paths.selectExpr("origin AS node_id", "target AS ancestor_id", "hops")


def compute_source_impact(calls: DataFrame) -> DataFrame:
    """Return downstream model and project counts and max hops per source in the current graph."""
    models = checkpoint(get_current_models(calls))
    edges = models.selectExpr("explode(parents) AS origin", "node_id AS target")
    sources = (
        edges.filter("startswith(origin, 'source.')")
        .groupBy("origin")
        .agg(F.count("*").alias("direct_models"))
    )
    paths = shortest_paths(edges, origins=sources.select("origin"))
    impact = (
        skew_join(
            paths, models.selectExpr("node_id AS target", "project_name"), ["target"]
        )
        .groupBy("origin")
        .agg(
            F.count("*").alias("affected_models"),
            F.count_distinct("project_name").alias("affected_projects"),
            F.max("hops").alias("max_hops"),
        )
    )
    return (
        sources.join(impact, "origin", "left")
        .fillna(0)
        .withColumnRenamed("origin", "source_id")
    )


def compute_build_levels(calls: DataFrame) -> DataFrame:
    """Compute each model's 1-based depth in the current graph; null if a cycle blocks its build."""
    models = get_current_models(calls)
    levels = longest_paths(
        models.selectExpr("node_id AS node", "parents", "1L AS weight")
    )
    return models.selectExpr("node_id", "bigint(size(parents)) AS parent_count").join(
        levels.toDF("node_id", "build_level"), "node_id"
    )


def find_critical_paths(calls: DataFrame) -> DataFrame:
    """Return each run's total build time and the duration and last node of its critical path.

    The critical path is the longest chain of dependent builds, so it is a lower bound on runtime
    regardless of thread count. It is null for runs with a cycle.
    """
    duration = F.greatest(
        micros_between(F.col("called_at"), F.col("ended_at")), F.lit(0)
    )
    builds = checkpoint(
        finished_builds(calls, "node_id")
        .select("run_id", "node_id", "depends_on", duration)
        .toDF("run_id", "node", "parents", "weight")
    )
    critical_paths = (
        longest_paths(builds, scope=["run_id"])
        .groupBy("run_id")
        .agg(
            F.expr(
                "if(count(total) = count(*), min(struct(-total, node, total)), null) AS chain"
            )
        )
    )
    return (
        builds.groupBy("run_id")
        .agg(F.count("*").alias("build_count"), F.sum("weight").alias("total_micros"))
        .join(critical_paths, "run_id")
        .selectExpr("*", "chain.total AS critical_micros", "chain.node AS last_node_id")
        .drop("chain")
    )


def find_skip_causes(results: DataFrame, calls: DataFrame) -> DataFrame:
    """Trace each skipped model to upstream failures in its run, through skipped models only.

    A skipped model has no start call, so its parents come from its starts in all other runs.
    Skipped models with no matching failure are returned with a null ``failed_model``.
    """
    projects = calls.groupBy("run_id").agg(F.min("project_name").alias("project_name"))
    outcomes = (
        results.filter("model_name IS NOT NULL AND status IN ('skipped', 'error')")
        .groupBy("run_id", "model_name")
        .agg(F.expr("bool_or(status = 'error') AS failed"))
    )
    models = checkpoint(
        skew_join(outcomes, projects, ["run_id"]).selectExpr(
            "run_id",
            "model_name",
            "failed",
            "concat('model.', project_name, '.') AS prefix",
        )
    )
    skipped = models.filter("NOT failed").selectExpr(
        "run_id",
        "model_name AS target",
        "prefix",
        "concat(prefix, model_name) AS node_id",
    )
    # Every edge targets a skipped model, so paths from a failure traverse only skipped models.
    edges = (
        skew_join(skipped, get_recorded_edges(calls), ["node_id"])
        .filter("startswith(parent_id, prefix)")
        .selectExpr(
            "run_id", "substr(parent_id, length(prefix) + 1) AS origin", "target"
        )
    )
    failed_or_skipped = models.selectExpr("run_id", "model_name AS origin", "failed")
    causes = shortest_paths(
        skew_join(edges, failed_or_skipped, ["run_id", "origin"], "left_semi"),
        scope=["run_id"],
        origins=failed_or_skipped.filter("failed"),
    )
    return skipped.join(causes, ["run_id", "target"], "left").selectExpr(
        "run_id", "target AS skipped_model", "origin AS failed_model", "hops"
    )
