"""Test that streaming results are independent of arrival order, batching, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from martflow.sources.catalog import (
    CUSTOMERS,
    HOOK_CALLS,
    LANDING_FILES,
    ORDERS,
    PAYMENTS,
    RUN_RESULTS,
)
from martflow.sources.tables import Table
from martflow.streaming import jobs
from tests.odd_rows import call
from tests.support import add_source_file, at, row_multiset

STREAMS = {
    jobs.stream_load_orders: LANDING_FILES,
    jobs.stream_merge_payments: PAYMENTS,
    jobs.stream_dim_customers: ORDERS,
    jobs.stream_payment_total_alerts: PAYMENTS,
    jobs.stream_execution_log: HOOK_CALLS,
    jobs.stream_stuck_models: HOOK_CALLS,
    jobs.stream_hourly_run_activity: HOOK_CALLS,
}


def fail_after_write(write_fn):
    def write_then_fail(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise RuntimeError("stopped before the batch was noted as done")

    return write_then_fail


def test_payment_clears_alert_raised_by_refund(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    add_source_file(
        data_dir, PAYMENTS, [{"orderid": None, "amount": -5, "_batched_at": at(9)}]
    )
    assert row_multiset(
        jobs.stream_payment_total_alerts(spark, data_dir, output_dir)
    ) == row_multiset([(None, -5, 1, at(9))])
    add_source_file(
        data_dir, PAYMENTS, [{"orderid": None, "amount": 5, "_batched_at": at(0)}]
    )
    assert jobs.stream_payment_total_alerts(spark, data_dir, output_dir).isEmpty()


def test_stuck_model_alert_uses_event_time_not_arrival_order(spark, tmp_path):
    def ingest_and_get_stuck_models(*hook_calls):
        add_source_file(tmp_path, HOOK_CALLS, hook_calls)
        alerts_df = jobs.stream_stuck_models(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.model_name for row in alerts_df.collect()]

    start_call = call("r", "model_start", 0, "slow")
    assert (
        ingest_and_get_stuck_models(start_call, call("other", "run_start", 900)) == []
    )
    assert ingest_and_get_stuck_models(call("other", "run_start", 901)) == ["slow"]
    assert (
        ingest_and_get_stuck_models(call("r", "model_end", 900, "slow"), start_call)
        == []
    )
