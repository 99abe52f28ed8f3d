"""Validate each job against its interface and SQL spec using sample and edge-case data."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from martflow.__main__ import discover_jobs
from martflow.plans.specs import read_sql_spec
from tests.support import assert_matches_spec, assert_matches_sql, arrow_to_tuples

JOBS = discover_jobs()
INTERFACES = tomllib.loads(Path(__file__).with_name("job_interfaces.toml").read_text())
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SKEW_HANDLING_JOBS = (
    "snapshot_customer_tiers",
    "orders_with_tier_as_of",
    "build_single_record_log",
    "run_result_summary",
    "job_records",
    "job_with_models",
    "job_timeline",
    "run_progress",
    "legacy_distinct_sources",
    "lineage_changes",
    "row_count_drift",
)


@pytest.mark.parametrize(
    "name", [n for n, job in JOBS.items() if read_sql_spec(job) or n in INTERFACES]
)
def test_job_matches_interface_and_sql_spec(spark, mixed_dir, name):
    result_df = JOBS[name](spark, mixed_dir)
    arrow_table = result_df.toArrow()
    if sql := read_sql_spec(JOBS[name]):
        assert_matches_sql(arrow_table, sql, mixed_dir)
    if interface := INTERFACES.get(name):
        expected_schema = StructType.fromDDL(interface["columns"])
        assert result_df.schema.simpleString() == expected_schema.simpleString()
        if key_columns := interface.get("key"):
            assert len(set(arrow_to_tuples(arrow_table.select(key_columns)))) == len(
                arrow_table
            )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "rows were left on executors"


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_skew_handling_preserves_results(spark, mixed_dir, tiny_groups, name):
    assert_matches_spec(JOBS[name], JOBS[name](spark, mixed_dir), mixed_dir)
