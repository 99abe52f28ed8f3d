"""Tests for scan and shuffle efficiency, based on physical plans and execution metrics."""

import random
import re

import pytest

from martflow.plans.audit import hooks
from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.quality.jobs import data_test_suite
from martflow.plans.reports.jobs import recent_queries
from martflow.plans.shop.jobs import incremental_fct_orders, merge_change_counts
from martflow.sources.catalog import (
    HOOK_CALLS,
    ORDERS,
    PAYMENTS,
    QUERY_HISTORY,
    RUN_RESULTS,
)
from martflow.sources.tables import Table
from martflow.streaming.jobs import stream_execution_log, stream_stuck_models
from tests.odd_rows import APRIL, DAY, JULY, OCTOBER, call
from tests.support import add_source_file, at, get_executed_plan, collect_task_metrics

HISTORY_RUNS = 40_000


@pytest.fixture
def keyed_reads(monkeypatch):
    """Capture every DataFrame returned by ``Table.read_for``."""
    captured_dfs = []
    original_read_for = Table.read_for

    def read_for_spy(table, keys):
        captured_dfs.append(original_read_for(table, keys))
        return captured_dfs[-1]

    monkeypatch.setattr(Table, "read_for", read_for_spy)
    return captured_dfs


def scanned_rows(rows):
    """Execute ``rows`` with AQE disabled and return the total output row count of its scans."""
    df = rows.select("*")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "Scan" in s.nodeName()
    )


def count_table_scans(rows, table):
    return (
        rows._jdf.queryExecution().executedPlan().toString().count(f"/{table}.parquet]")
    )


def test_single_run_hook_avoids_full_log_scan(spark, tmp_path, keyed_reads):
    history_df = spark.range(HISTORY_RUNS, numPartitions=10).selectExpr(
        "concat('JOB_', hash(id)) AS process_step_id",
        "'MODEL' AS record_type",
        "'m' AS model_name",
    )
    log = open_audit_log(spark, str(tmp_path)).adopt(history_df)
    run_id = history_df.first().process_step_id.removeprefix("JOB_")
    add_source_file(tmp_path, HOOK_CALLS, [call(run_id, "model_end", 1, "m")])
    add_source_file(tmp_path, QUERY_HISTORY, [])
    input_dfs = (
        source.read(spark, str(tmp_path)) for source in (HOOK_CALLS, QUERY_HISTORY)
    )
    assert log.complete_models(*input_dfs).count() == 1
    assert 0 < sum(map(scanned_rows, keyed_reads)) < HISTORY_RUNS / 5


def test_fail_models_does_not_shuffle_unaffected_payloads(spark, tmp_path):
    model_count = 200
    payload_bytes = 10_000
    data_dir = str(tmp_path)
    # Random parent names compress poorly, so shuffled payloads show up in the byte metrics.
    parents = (
        random.Random(i).randbytes(payload_bytes).hex() for i in range(model_count)
    )
    start_calls = [
        call("r", "model_start", 0, f"m{i}", depends_on=[f"model.shop.{parent}"])
        for i, parent in enumerate(parents)
    ]
    add_source_file(data_dir, HOOK_CALLS, [*start_calls, call("r", "run_end", 9)])
    add_source_file(data_dir, RUN_RESULTS, [("r", 1, "m7", "error", "broken", 1.0)])
    log = open_audit_log(spark, f"{data_dir}/out")
    calls_df = HOOK_CALLS.read(spark, data_dir)
    log.open_models(calls_df)
    tasks = collect_task_metrics(
        lambda: log.fail_models(calls_df, RUN_RESULTS.read(spark, data_dir))
    )
    failed_df = log.read().filter("execution_status_name = 'FAILED'")
    assert [row.model_name for row in failed_df.collect()] == ["m7"]
    assert 0 < sum(task.sent_bytes for task in tasks) < model_count * payload_bytes / 10


def test_open_models_deduplicates_against_log_before_building_payloads(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log = open_audit_log(spark, str(tmp_path / "out"))
    appended_dfs = []
    original_append = log.table.append
    monkeypatch.setattr(
        log.table,
        "append",
        lambda rows: appended_dfs.append(rows) or original_append(rows),
    )
    for model in ("first", "second"):
        add_source_file(tmp_path, HOOK_CALLS, [call("r", "model_start", 0, model)])
        opened_df = log.open_models(HOOK_CALLS.read(spark, str(tmp_path)))
        assert [row.model_name for row in opened_df.collect()] == [model]
    post_shuffle_plan, _, pre_shuffle_plan = get_executed_plan(
        appended_dfs[-1]
    ).partition("Exchange")
    assert "source_obj" in post_shuffle_plan and "source_obj" not in pre_shuffle_plan


@pytest.mark.parametrize("job", [stream_execution_log, stream_stuck_models])
def test_micro_batch_skips_unaffected_runs(spark, tmp_path, keyed_reads, job):
    add_source_file(tmp_path, RUN_RESULTS, [])
    historical_calls = [
        call(f"old {i}", "model_start", 0, "m") for i in range(HISTORY_RUNS)
    ]
    for calls in (historical_calls, [call("recent", "model_start", 1, "m")]):
        add_source_file(tmp_path, HOOK_CALLS, calls)
        keyed_reads.clear()
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert 0 < sum(map(scanned_rows, keyed_reads)) < 100


def test_incremental_fct_orders_scans_sources_once_per_batch(spark, tmp_path):
    load_times = [at(0), APRIL, JULY, OCTOBER]
    orders = [
        (i % 5, 1, DAY, "placed", loaded_at)
        for loaded_at in load_times
        for i in range(500)
    ]
    payments = [
        {"orderid": row[0], "amount": 1, "_batched_at": row[-1]} for row in orders
    ]
    add_source_file(tmp_path, ORDERS, orders)
    add_source_file(tmp_path, PAYMENTS, payments)
    tasks = collect_task_metrics(
        lambda: incremental_fct_orders(spark, str(tmp_path)).collect()
    )
    scan_count = sum(task.scanned_rows for task in tasks) // (
        len(orders) + len(payments)
    )
    # One additional scan identifies the batches that contain new rows.
    assert scan_count == len(load_times) + 1


@pytest.mark.parametrize("hot_rows", [0, 5_000])
def test_merge_change_counts_shuffles_rows_once(spark, tmp_path, tiny_groups, hot_rows):
    orders = [(i, 1, DAY, "placed", APRIL) for i in range(30_000)]
    add_source_file(tmp_path, ORDERS, orders + hot_rows * orders[:1])
    tasks = collect_task_metrics(
        lambda: merge_change_counts(spark, str(tmp_path)).collect()
    )
    assert sum(task.received_rows for task in tasks) < 1.15 * len(orders)


def test_recent_queries_filters_before_shuffling_query_text(spark, sample_dir):
    plan = get_executed_plan(recent_queries(spark, sample_dir))
    filtered_scan_pattern = (
        r"BroadcastHashJoin[^\n]*LeftSemi((?!Exchange).)*Scan[^\n]*query_text"
    )
    assert re.search(filtered_scan_pattern, plan, re.DOTALL)


def test_jobs_avoid_redundant_table_scans(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    outcomes_df = data_test_suite(spark, sample_dir)
    assert (
        count_table_scans(outcomes_df, "raw_orders"),
        count_table_scans(outcomes_df, "raw_customers"),
    ) == (3, 2)
    input_dfs = (
        source.read(spark, sample_dir)
        for source in (HOOK_CALLS, RUN_RESULTS, QUERY_HISTORY)
    )
    assert count_table_scans(hooks.build_log_from_calls(*input_dfs), "hook_calls") == 4
