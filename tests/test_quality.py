"""Tests for data quality checks, freshness thresholds and CLI exit codes."""

from dataclasses import replace
from datetime import timedelta

import pytest

from martflow import __main__ as command_line
from martflow.plans.quality import jobs, suite
from martflow.sources.catalog import CUSTOMERS, ORDERS, PAYMENTS, FreshnessRule
from tests.odd_rows import DAY
from tests.support import add_source_file, at, row_multiset


@pytest.fixture
def clean_dir(spark, tmp_path):
    add_source_file(tmp_path, CUSTOMERS, [(1, "A", "B")])
    add_source_file(
        tmp_path,
        ORDERS,
        [(1, 1, DAY, "returned", at(0.9)), (2, None, None, None, at(0))],
    )
    add_source_file(tmp_path, PAYMENTS, [])
    return str(tmp_path)


def test_suite_runs_custom_tests_and_isolates_errors(spark, clean_dir):
    def find_null_order_dates(df, _):
        return df.filter("order_date IS NULL")

    tests = [
        suite.not_null("stg_orders", "no_such_column"),
        suite.DataTest("stg_orders", "dated", "order_date", find_null_order_dates),
        suite.unique("stg_orders", "order_id"),
    ]
    outcomes_df = jobs.data_test_suite(spark, clean_dir, tests)
    assert row_multiset(
        outcomes_df.select("test_name", "failures", "status")
    ) == row_multiset(
        [("not_null", None, "error"), ("dated", 1, "fail"), ("unique", 0, "pass")]
    )
    assert not suite.all_passed(outcomes_df)


def test_cli_exit_code_reflects_suite_result(spark, clean_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    assert command_line.main(["data_test_suite", clean_dir]) == 0
    assert command_line.main(["data_test_suite", odd_dir]) == 1


def test_cli_forwards_freshness_check_timestamp(spark, clean_dir, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    report_path = f"{clean_dir}/report"
    command_line.main(
        ["source_freshness", clean_dir, "--at", str(at(60)), "--save", report_path]
    )
    assert row_multiset(
        spark.read.parquet(report_path).select("age_seconds")
    ) == row_multiset([(60,), (None,)])


@pytest.mark.parametrize(
    ("age", "status"),
    [(-5, "pass"), (21600, "pass"), (21601, "warn"), (43200, "warn"), (43201, "error")],
)
def test_freshness_limits_are_inclusive_and_empty_source_reports_error(
    spark, clean_dir, age, status
):
    assert row_multiset(
        jobs.source_freshness(spark, clean_dir, checked_at=at(age))
    ) == row_multiset(
        [("raw_orders", at(0.9), age, status), ("raw_payments", None, None, "error")]
    )


def test_freshness_gaps_use_per_source_thresholds(spark, tmp_path):
    orders = [{"_etl_loaded_at": at(second)} for second in (0, 60.9, 121, 125, 300)]
    add_source_file(tmp_path, ORDERS, orders)
    strict_source = replace(
        ORDERS, freshness=FreshnessRule(timedelta(minutes=1), timedelta(minutes=2))
    )
    gaps_df = jobs.freshness_gaps(
        spark, str(tmp_path), [strict_source, replace(PAYMENTS, freshness=None)]
    )
    assert row_multiset(gaps_df.drop("source_table")) == row_multiset(
        [(at(60.9), at(121), 61, "warn"), (at(125), at(300), 175, "error")]
    )
