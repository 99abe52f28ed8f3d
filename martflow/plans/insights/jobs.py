"""Estimation, model fitting and clustering jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martflow.defaults import TRAINING_END, YEAR_END
from martflow.plans.insights import builds, customers, errors
from martflow.plans.shop import staging
from martflow.sources.catalog import HOOK_CALLS, ORDERS, RUN_RESULTS


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers and orders per month and over all time."""
    return customers.estimate_customer_activity(
        staging.orders(ORDERS.read(spark, data_dir))
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = YEAR_END,
    num_segments: int = 5,
) -> DataFrame:
    """Segment the past year's customers by order frequency, recency and tenure."""
    return customers.segment_customers(
        staging.orders(ORDERS.read(spark, data_dir)), as_of.date(), num_segments
    )


def fit_model_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of build time on model row count for runtime planning."""
    return builds.fit_runtime_regression(HOOK_CALLS.read(spark, data_dir))


def predict_model_failure(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the failure risk of each attempt at or after ``training_end`` from earlier runs."""
    attempts = builds.get_build_attempts(
        HOOK_CALLS.read(spark, data_dir), RUN_RESULTS.read(spark, data_dir)
    )
    return builds.predict_failure_risk(attempts, training_end)


def group_errors_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error messages of all runs by cause to identify recurring failures."""
    return errors.group_by_cause(RUN_RESULTS.read(spark, data_dir))
