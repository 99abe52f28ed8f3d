"""Jobs that ingest CSV files from the landing zone."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.defaults import YEAR_END
from martflow.functions.times import time_literal, utc_now
from martflow.plans.ingest.validation import validate_files
from martflow.plans.ingest.warehouse import Warehouse
from martflow.plans.quality.suite import SHOP_TESTS, run_tests
from martflow.session import resolve_output_dir
from martflow.sources.catalog import (
    CUSTOMERS,
    LANDING_FILES,
    ORDERS,
    PAYMENTS,
    SHOP_SOURCES,
    Source,
)
from martflow.sources.landing import RawTable
from martflow.sources.tables import get_output_table


def _load_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: Source,
    loaded_at: datetime | None = None,
) -> DataFrame:
    table = RawTable(spark, resolve_output_dir(spark, output_dir), source)
    return _load_landing_files(table, data_dir, loaded_at or utc_now()).rows()


def _load_landing_files(
    table: RawTable, data_dir: str, loaded_at: datetime
) -> RawTable:
    files = LANDING_FILES.read(table.table.spark, data_dir)
    dataset_files = files.filter(F.col("dataset") == table.source.dataset)
    return table.load(dataset_files, time_literal(loaded_at))


def load_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new customer files into the raw table, quarantining bad lines; return the table."""
    return _load_source(spark, data_dir, output_dir, CUSTOMERS)


def load_orders_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = YEAR_END,
) -> DataFrame:
    """Load new order files with timestamp ``loaded_at`` (now if ``None``); return the raw table."""
    return _load_source(spark, data_dir, output_dir, ORDERS, loaded_at)


def load_payments_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = YEAR_END,
) -> DataFrame:
    """Load new payments with timestamp ``loaded_at`` (now if ``None``); return the raw table."""
    return _load_source(spark, data_dir, output_dir, PAYMENTS, loaded_at)


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landing file against its table's schema without loading it."""
    return validate_files(LANDING_FILES.read(spark, data_dir), SHOP_SOURCES)


def files_to_customer_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load the landing files, build and test the customer mart, and return the mart.

    Writes the three raw tables, their quarantine tables, ``dim_customers``, ``execution_log`` and
    ``data_test_outcomes`` to the output directory. A rerun, after an interruption or when new files
    arrive, loads only the files that are not in the raw tables yet. Data test failures are
    recorded; load and model failures are logged and then raised.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_at = loaded_at or utc_now()
    load_table = partial(_load_landing_files, data_dir=data_dir, loaded_at=loaded_at)
    run_id = warehouse.run(run_id or str(uuid.uuid4()), load_table)
    test_results = run_tests(warehouse.project.ref, SHOP_TESTS).withColumn(
        "run_id", F.lit(run_id)
    )
    get_output_table(spark, warehouse_dir, "data_test_outcomes").append(
        test_results.coalesce(1)
    )
    return warehouse.project.ref("dim_customers")


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "load",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a directory of CSV files, rebuild the mart and publish all tables; return their names.

    For this job, ``data_dir`` contains the CSV files themselves, in the subdirectories
    ``customers``, ``orders`` and ``payments``.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    published_names = warehouse.load_folder(data_dir, run_id, loaded_at)
    return spark.tvf.explode(F.lit(published_names)).toDF("object_name")
