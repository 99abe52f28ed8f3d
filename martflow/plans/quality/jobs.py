"""Data quality and monitoring jobs for the shop data and the audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martflow.defaults import FRESHNESS_CHECK_TIME
from martflow.functions.times import utc_now
from martflow.operators.rows import union_all
from martflow.plans.quality import checks, freshness, monitoring, suite
from martflow.plans.shop.models import create_shop_project
from martflow.plans.shop.staging import ORDER_STATUSES
from martflow.sources.catalog import EXECUTION_LOG, SHOP_SOURCES, Source

_PRIMARY_KEYS = {"stg_customers": "customer_id", "stg_orders": "order_id"}


def data_test_suite(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[suite.DataTest] = suite.SHOP_TESTS,
) -> DataFrame:
    """Run ``tests`` on the staging models; use ``suite.all_passed`` for the overall result."""
    return suite.run_tests(create_shop_project(spark, data_dir).ref, tests)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged customers and orders with a null primary key."""
    project = create_shop_project(spark, data_dir)
    return union_all(
        checks.find_null_rows(project.ref(model), key)
        .drop(key, "_etl_loaded_at")
        .selectExpr(f"'{model}' AS model_name", f"'{key}' AS column_name", "*")
        for model, key in _PRIMARY_KEYS.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys in the staged customers and orders."""
    project = create_shop_project(spark, data_dir)
    return union_all(
        checks.find_duplicate_values(project.ref(model), key).selectExpr(
            f"'{model}' AS model_name",
            f"'{key}' AS column_name",
            f"{key} AS key_value",
            "row_count",
        )
        for model, key in _PRIMARY_KEYS.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid order statuses with their row counts."""
    orders = create_shop_project(spark, data_dir).ref("stg_orders")
    return checks.find_unaccepted_values(orders, "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose customer does not exist."""
    project = create_shop_project(spark, data_dir)
    orders = project.ref("stg_orders").drop("_etl_loaded_at")
    return checks.orphans(
        orders, "customer_id", project.ref("stg_customers"), "customer_id"
    )


def check_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with a negative payment total."""
    payments = create_shop_project(spark, data_dir).ref("stg_payments")
    return checks.find_negative_totals(payments, "amount", per="order_id")


def check_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log for duplicate keys, models without a job and models left running."""
    return monitoring.find_log_inconsistencies(EXECUTION_LOG.read(spark, data_dir))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime | None = FRESHNESS_CHECK_TIME,
    sources: Sequence[Source] = SHOP_SOURCES,
) -> DataFrame:
    """Check each source's freshness as of ``checked_at``, or the current time if ``None``."""
    return freshness.freshness(
        lambda source: source.read(spark, data_dir), sources, checked_at or utc_now()
    )


def freshness_gaps(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SHOP_SOURCES
) -> DataFrame:
    """Find historical gaps between loads that exceeded a source's freshness thresholds."""
    return freshness.find_freshness_gaps(
        lambda source: source.read(spark, data_dir), sources
    )


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late-arriving orders by load date."""
    project = create_shop_project(spark, data_dir)
    return monitoring.summarize_quality_by_load_day(
        project.ref("stg_orders"), project.ref("stg_customers")
    )


def reconcile_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with no payment and payments with no matching order."""
    project = create_shop_project(spark, data_dir)
    return monitoring.reconcile_order_ids(
        project.ref("stg_orders"), project.ref("stg_payments")
    )


def approx_column_profile(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SHOP_SOURCES
) -> DataFrame:
    """Profile every column of the raw tables with row, null and approximate distinct counts."""
    return union_all(
        monitoring.profile_columns(source.read(spark, data_dir), source.table)
        for source in sources
    )


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each shop model would have if built now, without materializing it."""
    project = create_shop_project(spark, data_dir)
    return union_all(
        project.ref(model).selectExpr(
            f"'{model}' AS model_name", "count(*) AS row_count"
        )
        for model in project.models
    )
