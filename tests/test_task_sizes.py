"""Test that task sizes stay bounded for large tables with skewed keys."""

import pytest

from martflow.operators import joins
from martflow.operators.skew import MAX_GROUP_ROWS
from martflow.plans.quality.jobs import check_relationships, quality_by_load_day
from martflow.plans.shop.jobs import merge_change_counts, order_status_history
from martflow.sources.catalog import CUSTOMERS, ORDERS
from tests.odd_rows import DAY
from tests.support import add_source_file, assert_matches_spec, at, collect_task_metrics

TASK_ROWS = 1_000
STATUSES = ("placed", "placed", "shipped", None, "lost")


@pytest.fixture(params=["even", "skewed"])
def shop_dir(request, spark, tmp_path, configure, monkeypatch):
    """Write shop data with enough orders for at least 12 tasks, including duplicate, null and orphan keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    configure(
        {
            "spark.martflow.maxTaskRows": str(TASK_ROWS),
            MAX_GROUP_ROWS: "500",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    orders = [
        (i % 1_009, i % 997, DAY, STATUSES[i % 5], at(i % 7 * 50_000))
        for i in range(12_000)
    ]
    orders += [
        *orders[:50],
        (None, None, None, None, at(0)),
        (0, 0, DAY, "returned", at(0)),
    ]
    if request.param == "skewed":
        orders += [
            (1, (1, -1)[i % 2], DAY, STATUSES[i % 5], at(i // 9)) for i in range(6_000)
        ]
    add_source_file(tmp_path, ORDERS, orders)
    add_source_file(
        tmp_path,
        CUSTOMERS,
        [{"id": customer_id} for customer_id in (*range(900), 1, 2, None)],
    )
    return str(tmp_path)


def measure_max_shuffle_rows(job, spark, data_dir):
    """Validate the job's result and return the maximum number of shuffle rows read by any task."""
    task_metrics = collect_task_metrics(
        lambda: assert_matches_spec(job, job(spark, data_dir), data_dir)
    )
    return max(task.received_rows for task in task_metrics)


def test_order_status_history_has_bounded_task_size(spark, shop_dir):
    assert (
        measure_max_shuffle_rows(order_status_history, spark, shop_dir)
        < 1.5 * TASK_ROWS
    )


def test_quality_by_load_day_has_bounded_task_size(spark, shop_dir):
    assert (
        measure_max_shuffle_rows(quality_by_load_day, spark, shop_dir) < 1.5 * TASK_ROWS
    )


def test_check_relationships_has_bounded_task_size(spark, shop_dir):
    assert (
        measure_max_shuffle_rows(check_relationships, spark, shop_dir) < 1.5 * TASK_ROWS
    )


@pytest.mark.parametrize("repeats", [0, 3_000])
def test_check_relationships_has_bounded_task_size_with_many_customers(
    spark, shop_dir, configure, repeats
):
    configure({MAX_GROUP_ROWS: "2000"})
    customer_ids = [*range(1_000, 9_000), *[1, 950, None] * repeats]
    add_source_file(
        shop_dir, CUSTOMERS, [{"id": customer_id} for customer_id in customer_ids]
    )
    assert (
        measure_max_shuffle_rows(check_relationships, spark, shop_dir) < 1.5 * TASK_ROWS
    )
