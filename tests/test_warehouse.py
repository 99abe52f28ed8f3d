"""Test loading a landing directory into catalog tables that other sessions can query by name."""

import pytest

from martflow.plans.audit.records import STATUS
from martflow.plans.ingest.jobs import load_csv_folder
from martflow.plans.ingest.warehouse import Warehouse
from tests.support import row_multiset


def write_landing_file(landing_dir, relative_path, *lines):
    (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / relative_path).write_text("\n".join(["header", *lines]))


def test_published_objects_and_rebuilds_are_visible_to_other_sessions(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    query = """SELECT number_of_orders, (SELECT count(*) FROM analytics.stg_orders),
        (SELECT count(*) FROM analytics.stg_payments) FROM analytics.dim_customers"""
    write_landing_file(landing_dir, "customers/all.csv", "1,A,B")
    for order_count in (1, 2):
        write_landing_file(
            landing_dir,
            f"orders/day {order_count}/new.csv",
            f"{order_count},1,2025-01-01,placed",
            "rejected",
        )
        assert load_csv_folder(spark, str(landing_dir), output_dir).count() == 7
        assert spark.newSession().sql(query).collect() == [
            (order_count, order_count, 0)
        ]

    # A process with a separate catalog cannot resolve table names until it publishes the warehouse directory.
    for namespace in ("shop", "billing", "analytics"):
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    new_session = spark.newSession()
    Warehouse(new_session, output_dir).publish()
    assert new_session.sql(query).collect() == [(2, 2, 0)]


def test_failed_load_logs_failed_job_record(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        warehouse.load_folder(str(tmp_path / "missing"))
    assert row_multiset(warehouse.log.read()["record_type", STATUS]) == row_multiset(
        [("JOB", "FAILED")]
    )
