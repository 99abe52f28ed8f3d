"""Model definitions, dependencies and materializations for the shop project."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.times import time_sql
from martflow.plans.project import Model, Project, Seed, Snapshot
from martflow.plans.quality.gates import QualityGate
from martflow.plans.shop import marts, staging
from martflow.sources.catalog import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    STATUS_MAPPING,
    TIER_EXTRACTS,
    Source,
)

PROJECT_NAME = "shop"

SHOP_MODELS = (
    Model("stg_customers", staging.customers, [CUSTOMERS]),
    Model("stg_orders", staging.orders, [ORDERS]),
    Model("stg_payments", staging.payments, [PAYMENTS]),
    Model(
        "dim_customers",
        lambda customers, orders: marts.dim_customers(
            customers, marts.aggregate_customer_orders(orders)
        ),
        ["stg_customers", "stg_orders"],
        "table",
        cluster_by=["customer_id"],
    ),
    Model("fct_orders", marts.fct_orders, ["stg_orders", "stg_payments"], "table"),
    Model("customer_metrics", marts.customer_metrics, ["fct_orders"], "table"),
)

CUSTOMER_MART_MODELS = ("stg_customers", "stg_orders", "stg_payments", "dim_customers")

MART_QUALITY_GATES = (
    QualityGate.on_key(
        "dim_customers", "customer_id", control_total="number_of_orders"
    ),
    QualityGate.on_key("fct_orders", "order_id", control_total="amount"),
)


def create_source_reader(
    spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
) -> Callable[[Source], DataFrame]:
    """Create a reader for ``data_dir`` that excludes rows loaded at or after ``loaded_before``."""

    def read_source(source: Source) -> DataFrame:
        df = source.read(spark, data_dir)
        if loaded_before and source.loaded_at:
            return df.filter(f"{source.loaded_at} < {time_sql(loaded_before)}")
        return df

    return read_source


def create_shop_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[Model] = SHOP_MODELS,
    loaded_before: datetime | None = None,
) -> Project:
    """Create the shop project, using the raw tables in ``data_dir`` as sources."""
    source_reader = create_source_reader(spark, data_dir, loaded_before)
    return Project(spark, PROJECT_NAME, models, source_reader, output_dir)


def create_enrichment_project(
    spark: SparkSession, data_dir: str, status_csv: str, output_dir: str | None = None
) -> Project:
    """Create the project that enriches orders with customer name, status label and tier history."""
    status_seed = Seed("order_status_mapping", status_csv, STATUS_MAPPING.schema)
    tier_snapshot = Snapshot(
        "customers_snapshot", TIER_EXTRACTS, ["customer_id"], ["tier"], "extracted_at"
    )
    models = (
        Model("stg_customers", staging.customers, [CUSTOMERS]),
        Model("customer_names", marts.customer_names, ["stg_customers"], "ephemeral"),
        Model(
            "enriched_orders",
            lambda orders, *lookups: marts.enrich_orders(
                staging.orders(orders), *lookups
            ),
            [ORDERS, "customer_names", status_seed, tier_snapshot],
            "table",
        ),
    )
    return Project(
        spark, "store", models, create_source_reader(spark, data_dir), output_dir
    )
