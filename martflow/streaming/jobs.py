"""Streaming jobs that process all available data and return the resulting table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run a stream
continuously, build its ``StreamingTable`` and call ``StreamingTable.start``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.shop import marts, staging
from martflow.session import resolve_output_dir
from martflow.sources.catalog import (
    CUSTOMERS,
    HOOK_CALLS,
    LANDING_FILES,
    ORDERS,
    PAYMENTS,
    RUN_RESULTS,
)
from martflow.streaming import audit, shop


def stream_load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order files as they arrive, each exactly once."""
    files = LANDING_FILES.stream(spark, data_dir)
    return shop.stream_landing_files(
        files, resolve_output_dir(spark, output_dir), ORDERS
    ).catch_up()


def stream_merge_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge payment changes into a table holding the latest record for each payment."""
    changes = staging.payments(PAYMENTS.stream(spark, data_dir)).drop("amount_dollars")
    location = f"{resolve_output_dir(spark, output_dir)}/current_payments"
    return shop.stream_latest_records(
        changes, location, marts.PAYMENT_DEDUP_RULE
    ).catch_up()


def stream_dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the customer dimension as orders arrive."""
    orders = staging.orders(ORDERS.stream(spark, data_dir))
    customers = staging.customers(CUSTOMERS.read(spark, data_dir))
    location = f"{resolve_output_dir(spark, output_dir)}/live_dim_customers"
    return shop.stream_customer_dimension(orders, customers, location).catch_up()


def stream_payment_total_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise alerts for orders with a negative payment total and clear them once resolved."""
    payments = staging.payments(PAYMENTS.stream(spark, data_dir))
    location = f"{resolve_output_dir(spark, output_dir)}/payment_alerts"
    return shop.stream_negative_total_alerts(payments, location).catch_up()


def stream_execution_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the status of every job and model from hook calls, which may arrive out of order."""
    hook_calls = HOOK_CALLS.stream(spark, data_dir)
    run_results = RUN_RESULTS.read(spark, data_dir)
    location = f"{resolve_output_dir(spark, output_dir)}/run_status"
    return audit.run_status(hook_calls, run_results, location).catch_up()


def stream_stuck_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Alert on models that did not finish within ``patience`` of their start time."""
    location = f"{resolve_output_dir(spark, output_dir)}/stuck_models"
    return audit.stuck_models(
        HOOK_CALLS.stream(spark, data_dir), location, patience
    ).catch_up()


def stream_hourly_run_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of runs, model starts, completions and rows built per project."""
    location = f"{resolve_output_dir(spark, output_dir)}/hourly_run_activity"
    return audit.stream_hourly_activity(
        HOOK_CALLS.stream(spark, data_dir), location
    ).catch_up()
