"""Test audit data that hook jobs persist but do not return, and the log's alternate formats."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest

from martflow.plans.audit import jobs, payloads, store
from martflow.plans.audit.records import (
    LOG_COLUMNS,
    ROW_ID,
    STATUS,
    filter_log,
    latest_rows,
)
from martflow.plans.reports import jobs as reports
from martflow.plans.reports import legacy
from martflow.sources.catalog import (
    EXECUTION_LOG,
    HOOK_CALLS,
    LOG_PAYLOAD_COLUMNS,
    ROW_COUNT_COLUMNS,
)
from martflow.sources.tables import get_output_table
from tests import odd_rows
from tests.support import (
    add_source_file,
    at,
    row_multiset,
    read_parquet_bytes,
    get_executed_plan,
)


def collect_log_by_model(log_df, run_id):
    """Return a run's log rows keyed by model name, parsing any valid JSON payloads."""
    rows = {
        row.model_name: row.asDict() for row in filter_log(log_df, run_id).collect()
    }
    for row in rows.values():
        for name in LOG_PAYLOAD_COLUMNS:
            try:
                row[name] = json.loads(row[name])
            except (TypeError, ValueError):
                continue
    return rows


def steps(row):
    events = row["step_execution_obj"]["execution_timeline"]
    return [
        (event["step_number"], event["step_type"], event["level"]) for event in events
    ]


def read_exported_documents(export_dir):
    file_contents = (path.read_bytes() for path in export_dir.rglob("part-*"))
    return [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]


@pytest.fixture(scope="module")
def built_log(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("built"))
    for _ in range(2):
        jobs.build_execution_log(spark, odd_dir, output_dir)
    return jobs.open_audit_log(spark, output_dir).read()


@pytest.fixture(scope="module")
def updated_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("updated"))
    jobs.apply_hook_calls(spark, odd_dir, output_dir)
    return output_dir


def test_rebuilt_log_has_expected_schema_and_unique_keys(built_log):
    assert built_log.dtypes == list(LOG_COLUMNS.items())
    assert built_log.count() == store.compact(built_log).count() == 6


def test_model_row_contains_sources_destination_counters_and_timeline(built_log):
    row = collect_log_by_model(built_log, "one")["a"]
    assert row["source_obj"] == {
        "source_1": {
            "type": "source",
            "name": "shop.orders",
            "node_id": "source.odd.shop.orders",
        },
        "source_3": {"type": "source", "node_id": "source.odd.short"},
        "source_4": {"type": "unknown_metric", "name": "m", "node_id": "metric.odd.m"},
        "source_5": {"type": "unknown_", "node_id": ""},
        "source_6": {"type": "unknown_Model", "name": "x", "node_id": "Model.odd.x"},
    }
    assert row["destination_obj"]["full_name"] == "ODD_PROD.marts.a"
    assert row["process_config_obj"]["execution_type"] == "VIEW_REFRESH"
    assert [row[name] for name in ROW_COUNT_COLUMNS] == [5, 0, 0, 0, 0]
    step = row["step_execution_obj"]
    assert (step["query_id_start"], step["query_id_end"]) == ("q0", "q1")
    assert step["execution_timeline"][0]["timestamp"] == "2025-03-09 02:00:01.999"
    assert step["execution_timeline"][1] == {
        "step_number": 2,
        "timestamp": "2025-03-09 02:00:02.100",
        "level": "Info",
        "step_type": "MODEL_COMPLETE",
        "title": "Model Completed: a",
        "query_id": "q1",
        "query_result": {"rows_in_destination": 0, "execution_status": "SUCCESS"},
        "metrics": {
            "rows_total": 0,
            **dict.fromkeys(ROW_COUNT_COLUMNS, 0),
            "rows_produced": 5,
        },
        "content": {
            "model": "a",
            "status": "SUCCESS",
            "rows_processed": 0,
            "destination_table": "ODD_PROD.marts.a",
        },
    }


def test_error_result_marks_job_and_completed_model_as_failed(built_log):
    rows = collect_log_by_model(built_log, "one")
    assert steps(rows["b"])[1:] == [
        (2, "MODEL_COMPLETE", "Info"),
        (3, "MODEL_FAILED", "Error"),
    ]
    assert rows["b"]["error_message_obj"]["error_message"] == "Unknown error"
    assert steps(rows[None]) == [(1, "JOB_START", "Info"), (2, "JOB_COMPLETE", "Info")]
    assert rows[None]["error_message_obj"] == {"error_count": 1, "status": "FAILED"}
    settings = rows[None]["process_config_obj"]
    assert (
        settings.items()
        >= {"invocation_id": "one", "full_refresh": True, "threads": 4}.items()
    )


def test_updates_repair_malformed_timelines_and_preserve_external_events(
    spark, updated_dir
):
    rows = collect_log_by_model(
        jobs.open_audit_log(spark, updated_dir).read(), "stored"
    )
    expected_steps = [(1, "MODEL_START", "Info"), (2, "MODEL_COMPLETE", "Info")]
    assert steps(rows["cut_off"]) == steps(rows["text_timeline"]) == expected_steps
    assert rows["text_timeline"]["step_execution_obj"]["query_id_start"] == "q"
    *existing_events, new_event = rows["foreign"]["step_execution_obj"][
        "execution_timeline"
    ]
    assert existing_events == odd_rows.EVENTS and new_event["step_number"] == 5
    message = rows["twice"]["error_message_obj"]["error_message"]
    assert message == ('it\'s "bad" \U0001f9e9' * 60)[:500]


def test_updates_deduplicate_updated_keys_and_preserve_other_rows(
    spark, odd_dir, updated_dir
):
    before_df = EXECUTION_LOG.read(spark, odd_dir)
    after_df = jobs.open_audit_log(spark, updated_dir).read().select(*before_df.columns)
    replaced_keys = [
        row[1:4]
        for row in (row_multiset(before_df) - row_multiset(after_df)).elements()
    ]
    written_keys = [
        row[1:4]
        for row in (
            row_multiset(filter_log(after_df, "stored")) - row_multiset(before_df)
        ).elements()
    ]
    assert (len(replaced_keys), len(written_keys)) == (7, 5) and set(
        replaced_keys
    ) == set(written_keys)


def test_apply_hook_calls_is_idempotent(spark, odd_dir, updated_dir):
    first_run_rows = row_multiset(jobs.open_audit_log(spark, updated_dir).read())
    jobs.apply_hook_calls(spark, odd_dir, updated_dir)
    assert (
        row_multiset(jobs.open_audit_log(spark, updated_dir).read()) == first_run_rows
    )


def test_sequential_hook_jobs_match_apply_hook_calls(
    spark, odd_dir, updated_dir, tmp_path
):
    start_jobs = (jobs.log_open_jobs, jobs.log_open_models)
    for job in (
        *start_jobs,
        jobs.log_complete_models,
        jobs.log_fail_models,
        jobs.log_close_jobs,
    ):
        job(spark, odd_dir, str(tmp_path))
    log_df = jobs.open_audit_log(spark, str(tmp_path)).read()
    assert row_multiset(log_df) == row_multiset(
        jobs.open_audit_log(spark, updated_dir).read()
    )
    assert filter_log(log_df, "legacy").count() > 0


def test_late_arriving_start_with_earlier_timestamp_is_inserted_once(spark, tmp_path):
    for seconds in (10, 5):
        add_source_file(
            tmp_path, HOOK_CALLS, 2 * [odd_rows.call("r", "run_start", seconds)]
        )
        assert jobs.log_open_jobs(spark, str(tmp_path), str(tmp_path)).count() == 1
    assert jobs.log_open_jobs(spark, str(tmp_path), str(tmp_path)).isEmpty()
    start_times_df = reports.job_records(spark, str(tmp_path)).select(
        "execution_start_tmstp"
    )
    assert row_multiset(start_times_df) == row_multiset([(at(5),), (at(10),)])


def test_close_abandoned_runs_is_idempotent_and_preserves_other_rows(spark, tmp_path):
    make_row = odd_rows.log_row
    make_call = odd_rows.call
    data_dir = str(tmp_path)
    timeline = {"execution_timeline": odd_rows.EVENTS}
    abandoned_rows = [
        make_row("killed", "JOB", None, "RUNNING", 0.9),
        make_row(
            "killed", "MODEL", "retried", "RUNNING", 2, step_execution_obj=timeline
        ),
        make_row("legacy", None, None, "RUNNING", 0, step_execution_obj={"models": []}),
    ]
    other_rows = [
        make_row("killed", "MODEL", "retried", "RUNNING", 1),
        make_row("killed", "MODEL", "built", "RUNNING", 1),
        make_row("ending", "JOB", None, "RUNNING", 0),
        make_row("closed", "JOB", None, "SUCCESS", 0),
        make_row("closed", "MODEL", "m", "RUNNING", 0),
        make_row("at the limit", "JOB", None, "RUNNING", 40),
    ]
    add_source_file(data_dir, EXECUTION_LOG, abandoned_rows + other_rows)
    calls = [
        make_call("killed", "model_end", 7, "built"),
        make_call("ending", "run_end", 1),
    ]
    add_source_file(data_dir, HOOK_CALLS, calls)

    def close_runs():
        closed_df = jobs.close_abandoned_runs(
            spark, data_dir, data_dir, at(100), timedelta(seconds=60)
        )
        return row_multiset(
            closed_df.select(
                ROW_ID, STATUS, "execution_end_tmstp", "processing_time_sec"
            )
        )

    expected_timings = [(at(7), 7), (at(7), 5), (at(0), 0)]
    assert close_runs() == row_multiset(
        (row[ROW_ID], "FAILED", *timing)
        for row, timing in zip(abandoned_rows, expected_timings)
    )
    before_df = EXECUTION_LOG.read(spark, data_dir)
    after_df = jobs.open_audit_log(spark, data_dir).read()
    unchanged_rows = row_multiset(before_df) & row_multiset(
        after_df.select(*before_df.columns)
    )
    assert (unchanged_rows.total(), after_df.count()) == (
        len(other_rows),
        before_df.count(),
    )
    rows = collect_log_by_model(latest_rows(after_df), "killed")
    assert steps(rows[None])[-1] == (2, "JOB_FAILED", "Error")
    assert (
        rows["retried"]["step_execution_obj"]["execution_timeline"][:-1]
        == odd_rows.EVENTS
    )
    files_before = read_parquet_bytes(data_dir)
    assert close_runs().total() == 3 and read_parquet_bytes(data_dir) == files_before


def test_opened_rows_default_to_null_columns_and_zero_model_counters(spark, tmp_path):
    calls = [
        odd_rows.call("r", "run_start", 0),
        odd_rows.call("r", "model_start", 1, "m"),
    ]
    add_source_file(tmp_path, HOOK_CALLS, calls)
    for job in (jobs.log_open_jobs, jobs.log_open_models):
        job(spark, str(tmp_path), str(tmp_path))
    rows = collect_log_by_model(jobs.open_audit_log(spark, str(tmp_path)).read(), "r")
    assert [
        rows[None][name] for name in (*ROW_COUNT_COLUMNS, "execution_end_tmstp")
    ] == [None] * 6
    assert [rows["m"][name] for name in (*ROW_COUNT_COLUMNS, "source_obj")] == [
        0,
        0,
        0,
        0,
        0,
        {},
    ]


def test_export_writes_nested_json_and_round_trips(spark, odd_dir, built_log, tmp_path):
    assert row_multiset(
        jobs.export_log_payloads(spark, odd_dir, str(tmp_path))
    ) == row_multiset(built_log)
    documents = read_exported_documents(tmp_path)
    assert len(documents) == 6
    assert all(
        document["step_execution_obj"]["execution_timeline"] for document in documents
    )


def test_external_log_export_omits_invalid_payloads(spark, mixed_dir, tmp_path):
    log_df = EXECUTION_LOG.read(spark, mixed_dir)
    payloads.export_json_lines(
        payloads.sanitize_payloads(log_df), str(tmp_path / "export")
    )
    documents = read_exported_documents(tmp_path)
    assert len(documents) == log_df.count()
    (truncated_document,) = (
        document for document in documents if document.get("model_name") == "cut_off"
    )
    assert "step_execution_obj" not in truncated_document


def test_import_stores_typed_payloads_and_quarantines_invalid_json(
    spark, odd_dir, tmp_path
):
    jobs.import_log_payloads(spark, odd_dir, str(tmp_path))
    typed_df = get_output_table(spark, str(tmp_path), "typed_log").read()
    rows = {row.model_name: row for row in latest_rows(typed_df).collect()}
    assert rows["twice"].source_obj["source_2"].type == "seed"
    assert (
        rows["stray"].sources_by_model["dim_customers"]["source_2"].name == "customers"
    )
    assert rows["stray"].step_execution_obj.models[2].start_time == at(1800.25)
    quarantine_df = get_output_table(
        spark, str(tmp_path), "quarantined_payloads"
    ).read()
    assert row_multiset(
        quarantine_df.select("model_name", "payload", "original_text")
    ) == row_multiset(
        [
            ("cut_off", "step_execution_obj", '{"query_id_start":"q"'),
            ("text_timeline", "destination_obj", '{"table": "t"} trailing'),
            (None, "error_message_obj", ""),
            (None, "destination_obj", "{'a': 1}"),
        ]
    )
    original_df = EXECUTION_LOG.read(spark, odd_dir)
    assert row_multiset(
        legacy.get_model_details(payloads.encode(typed_df))
    ) == row_multiset(legacy.get_model_details(original_df))


def test_single_record_log_is_compatible_with_legacy_reports(spark, odd_dir, tmp_path):
    jobs.build_single_record_log(spark, odd_dir, str(tmp_path))
    log_df = payloads.encode(
        get_output_table(spark, str(tmp_path), "single_record_log").read()
    )
    log_df = filter_log(log_df, "stored")
    assert row_multiset(
        legacy.get_model_details(log_df).select("model_no", "model_name", "start_time")
    ) == row_multiset(
        [
            (1, "twice", at(1.9)),
            (2, "cut_off", at(3)),
            (3, "foreign", at(3)),
            (4, "text_timeline", at(3)),
            (5, "left_out", None),
        ]
    )
    assert (
        legacy.get_model_sources(log_df, "twice")
        .filter("source_key IS NOT NULL")
        .count()
        == 4
    )


def test_migration_adds_only_missing_columns_and_is_idempotent(spark, tmp_path):
    legacy_row = {
        ROW_ID: 1,
        "process_step_id": "JOB_r",
        STATUS: "SUCCESS",
        "update_tmstp": at(0),
    }
    legacy_row |= {"rows_inserted": 7, "site_column": "kept"}
    add_source_file(tmp_path, EXECUTION_LOG, pa.Table.from_pylist([legacy_row]))
    jobs.migrate_log(spark, str(tmp_path), str(tmp_path))
    migrated_df = get_output_table(spark, str(tmp_path), "migrated_log").read()
    column_defaults = dict.fromkeys(
        ["model_name", "parent_step_id", *ROW_COUNT_COLUMNS]
    ) | {"record_type": "JOB"}
    assert migrated_df.first().asDict() == column_defaults | legacy_row
    assert row_multiset(store.migrate(migrated_df)) == row_multiset(migrated_df)


def test_single_model_report_uses_predicate_pushdown(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    report_df = reports.model_sources(spark, odd_dir, run_id="stored", model="twice")
    plan = get_executed_plan(report_df)
    assert (
        "EqualTo(process_step_id,JOB_stored)" in plan
        and "EqualTo(model_name,twice)" in plan
    )
    assert "step_execution_obj" not in plan and plan.count("from_json") == 1
    assert report_df.count() == 4
