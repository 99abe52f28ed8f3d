"""Validate reports on a small execution log against manually calculated results."""

from datetime import date

import pytest

from martflow.plans.reports import jobs
from martflow.sources.catalog import EXECUTION_LOG
from tests.odd_rows import log_row
from tests.support import add_source_file, at, row_multiset


def parent(dependency_type, name):
    return {
        "type": dependency_type,
        "name": name,
        "node_id": f"{dependency_type}.demo.{name}",
    }


def timeline(*events, **fields):
    entries = [
        {
            "step_number": step_number,
            "step_type": step_type,
            "timestamp": f"2025-03-09 02:00:0{second}.000",
        }
        for step_number, (step_type, second) in enumerate(events, start=1)
    ]
    return {"execution_timeline": entries, **fields}


LOG = [
    log_row(
        "new",
        "JOB",
        None,
        "FAILED",
        0,
        source_data_cnt=10,
        step_execution_obj=timeline(
            ("JOB_START", 0), ("JOB_COMPLETE", 9), total_models=2
        ),
    ),
    log_row(
        "new",
        "MODEL",
        "a",
        "SUCCESS",
        1,
        execution_end_tmstp=at(4),
        processing_time_sec=3,
        source_data_cnt=10,
        rows_inserted=7,
        source_obj={
            "source_1": parent("seed", "labels"),
            "source_2": parent("ref", "x"),
        },
        destination_obj={"table": "table_a"},
        step_execution_obj=timeline(("MODEL_START", 1), ("MODEL_COMPLETE", 4)),
    ),
    log_row(
        "new",
        "MODEL",
        "b",
        "FAILED",
        2,
        execution_end_tmstp=at(9),
        source_obj='{"source_1": {"type": "seed"}, "source_1": {"type": "ref", "name": "a"}}',
        error_message_obj={"error_message": "broke"},
        step_execution_obj=timeline(("MODEL_START", 2), ("MODEL_FAILED", 9)),
    ),
    # The next two payloads are synthetic edge cases for JSON parsing.
    log_row(
        "cut",
        "JOB",
        None,
        "RUNNING",
        0,
        step_execution_obj='{"total_models":4}],"x":[1',
    ),
    log_row(
        "odd",
        "JOB",
        None,
        "SUCCESS",
        0,
        step_execution_obj='{"k":1,"k":2,"total_models":2.7,"job_status":"OK","failed_models":1}',
    ),
    log_row(
        "old",
        None,
        None,
        "FAILED",
        0,
        execution_type_name="DBT_JOB_RUN",
        execution_end_tmstp=at(6),
        source_obj={
            "dim_customers": {"source_1": parent("ref", "stg_customers")},
            "b": {},
        },
        destination_data_cnt_obj={"total_models": 2},
        step_execution_obj={
            "models": [
                {"model_name": "a", "status": "SUCCESS", "duration_seconds": 5},
                {
                    "model_name": "b",
                    "status": "FAILED",
                    "duration_seconds": True,
                    "end_time": "2025",
                },
            ]
        },
    ),
]
MARCH = date(2025, 3, 1)

# Map each report to the columns to compare and the full list of expected rows.
EXPECTED = {
    jobs.job_records: (
        "model_name job_first_position models_first_position",
        [(None, 1, 3), ("a", 2, 1), ("b", 3, 2), (None, 1, 1), (None, 1, 1)],
    ),
    jobs.job_models: (
        "model_name row_count table_name run_position",
        [("a", 10, "table_a", 1), ("b", None, None, 2)],
    ),
    jobs.job_summary: (
        "process_step_id job_status total_models failed",
        [
            ("JOB_new", None, 2, None),
            ("JOB_cut", None, None, None),
            ("JOB_odd", "OK", None, 1),
        ],
    ),
    jobs.job_with_models: (
        "job_id model_name",
        [("JOB_new", "a"), ("JOB_new", "b"), ("JOB_cut", None), ("JOB_odd", None)],
    ),
    jobs.job_timeline: (
        "event_no model_name",
        [*enumerate([None, "a", "b", "a", "b", None], 1)],
    ),
    jobs.job_error_rollup: ("error_count errors", [(1, "b: broke")]),
    jobs.failed_models: ("model_name error_message list_position", [("b", "broke", 1)]),
    jobs.run_progress: (
        "event_no completed failed running",
        [(1, 0, 0, 1), (2, 0, 0, 2), (3, 1, 0, 1), (4, 1, 1, 0)],
    ),
    jobs.rows_affected_rollup: ("rows_inserted run_inserted", [(7, 7), (0, 7)]),
    jobs.model_sources: (
        "model_name source_key source_name",
        [("a", "source_1", "labels"), ("a", "source_2", "x"), ("b", "source_1", "a")],
    ),
    jobs.model_timeline: (
        "event_no step_type",
        [
            (1, "MODEL_START"),
            (2, "MODEL_COMPLETE"),
            (1, "MODEL_START"),
            (2, "MODEL_FAILED"),
        ],
    ),
    jobs.dependency_type_counts: (
        "dependency_type dependency_count run_position",
        [("ref", 2, 1), ("seed", 1, 2)],
    ),
    jobs.seed_and_snapshot_dependents: (
        "model_name dependency_name",
        [("a", "labels")],
    ),
    jobs.model_health: (
        "model_name run_month attempts failure_rate mean_seconds",
        [("a", MARCH, 2, 0.0, 4.0), ("b", MARCH, 2, 1.0, None)],
    ),
    jobs.legacy_model_details: (
        "model_no model_name duration_seconds end_time",
        [(1, "a", 5, None), (2, "b", None, None)],
    ),
    jobs.legacy_job_summary: ("process_step_id total_models", [("JOB_old", 2)]),
    jobs.legacy_failed_models: ("model_no model_name", [(2, "b")]),
    jobs.legacy_model_sources: (
        "source_key source_name",
        [("source_1", "stg_customers")],
    ),
    jobs.legacy_source_counts: (
        "model_name source_count",
        [("dim_customers", 1), ("b", 0)],
    ),
    jobs.legacy_distinct_sources: (
        "source_type source_name",
        [("ref", "stg_customers")],
    ),
    jobs.legacy_source_dependents: (
        "model_name source_name",
        [("dim_customers", "stg_customers")],
    ),
}


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("log")
    add_source_file(data_dir, EXECUTION_LOG, LOG)
    return str(data_dir)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, log_dir, report):
    columns, expected_rows = EXPECTED[report]
    assert row_multiset(report(spark, log_dir).select(columns.split())) == row_multiset(
        expected_rows
    )
