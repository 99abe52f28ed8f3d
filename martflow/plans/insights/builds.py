"""Estimate model runtime and failure risk from build history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import micros_between, time_literal
from martflow.operators.joins import skew_join
from martflow.plans.audit.calls import finished_builds, latest_calls
from martflow.session import checkpoint

# Smoothing pseudo-counts: attempts at the overall failure rate for each node, and failures added to
# both the observed and expected counts for each context. They limit the effect of sparse history.
_PRIOR_ATTEMPTS = 4
_PRIOR_FAILURES = 10


def fit_runtime_regression(calls: DataFrame) -> DataFrame:
    """Fit a linear regression of log seconds on log rows per materialization and refresh mode."""
    duration_seconds = micros_between(F.col("called_at"), F.col("ended_at")) / 1e6
    observations = (
        finished_builds(calls, "model_name")
        .filter("ended_at > called_at AND model_rows >= 0")
        .select(
            F.expr("coalesce(materialization, 'view') AS materialization"),
            F.expr("full_refresh IS TRUE AS full_refresh"),
            F.log1p("model_rows").alias("x"),
            F.log(duration_seconds).alias("y"),
        )
    )
    slope = "if(min(x) = max(x), 0, coalesce(regr_slope(y, x), 0))"
    return observations.groupBy("materialization", "full_refresh").agg(
        F.expr("count(*) AS build_count"),
        F.expr(f"{slope} AS slope"),
        F.expr(f"avg(y) - {slope} * avg(x) AS intercept"),
    )


def get_build_attempts(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest start per run and model, with a ``failed`` flag and its ``context``.

    Only models that succeeded or failed are included. The context combines the environment (the
    target database's suffix) and the refresh mode.
    """
    join_keys = ["run_id", "model_name"]
    outcomes = (
        results.filter("status IN ('success', 'error')")
        .groupBy(*join_keys)
        .agg(F.expr("bool_or(status = 'error') AS failed"))
    )
    context = "concat(substring_index(target_database, '_', -1), if(full_refresh, '/full', ''))"
    starts = latest_calls(calls, "model_start", join_keys)
    return starts.selectExpr(
        *join_keys, "called_at", "node_id", f"{context} AS context"
    ).join(outcomes, join_keys)


def predict_failure_risk(attempts: DataFrame, training_end: datetime) -> DataFrame:
    """Train on attempts before ``training_end`` and predict the failure ``risk`` of the rest.

    The model is an empirical Bayes failure rate per node, whose odds are multiplied by a context
    factor: the ratio of observed failures to those expected from the node rates. Fitting uses only
    aggregations, so it scales to any number of nodes and is deterministic.
    """
    attempts = checkpoint(attempts)
    is_training = F.col("called_at") < time_literal(training_end)
    training_counts = (
        attempts.filter(is_training)
        .groupBy("node_id", "context")
        .agg(F.expr("count(*) AS tried"), F.expr("count_if(failed) AS failures"))
    )
    base_rate_df = attempts.filter(is_training).selectExpr(
        "(count_if(failed) + 1) / (count(*) + 2)"
    )
    base_rate = F.lit(base_rate_df.first()[0])
    rate = (F.sum("failures") + _PRIOR_ATTEMPTS * base_rate) / (
        F.sum("tried") + _PRIOR_ATTEMPTS
    )
    node_rates = training_counts.groupBy("node_id").agg(rate.alias("rate"))

    def add_failure_rate(df: DataFrame) -> DataFrame:
        joined = skew_join(df, node_rates, ["node_id"], "left")
        return joined.withColumn("rate", F.coalesce("rate", base_rate))

    expected = "double(sum(cast(tried * rate AS decimal(28,9))))"
    factor = f"(sum(failures) + {_PRIOR_FAILURES}) / ({expected} + {_PRIOR_FAILURES}) AS factor"
    factors = add_failure_rate(training_counts).groupBy("context").agg(F.expr(factor))
    return (
        skew_join(
            add_failure_rate(attempts.filter(~is_training)),
            factors,
            ["context"],
            "left",
        )
        .withColumn("weight", F.expr("rate * coalesce(factor, 1)"))
        .selectExpr(
            "run_id", "model_name", "failed", "weight / (weight + 1 - rate) AS risk"
        )
    )
