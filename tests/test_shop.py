"""Test shop models against hand-computed results, including table state after reruns and restarts."""

from datetime import date, datetime

import pytest

from martflow.operators.incremental import MergeRule, merge_batch
from martflow.operators.skew import MAX_GROUP_ROWS
from martflow.plans.shop import jobs
from martflow.plans.shop.models import create_shop_project
from martflow.sources.catalog import CUSTOMERS, ORDERS, PAYMENTS, TIER_EXTRACTS
from martflow.sources.tables import Table
from tests import odd_rows
from tests.odd_rows import APRIL, DAY, JULY, OCTOBER
from tests.support import (
    add_source_file,
    assert_matches_spec,
    at,
    row_multiset,
    read_parquet_bytes,
    get_executed_plan,
    create_df,
)


def test_dim_customers_preserves_all_customer_rows(spark, odd_dir):
    dim_df = jobs.dim_customers(spark, odd_dir).drop("first_name", "last_name")
    assert row_multiset(dim_df) == row_multiset(
        [
            *[(-1, date(1970, 1, 1), date(2099, 12, 31), 5)] * 3,
            (-2, DAY, DAY, 0),
            (-3, None, None, 0),
            (None, None, None, 0),
        ]
    )


def test_fct_orders_uses_latest_load_and_counts_each_payment_row_once(spark, odd_dir):
    assert row_multiset(
        jobs.fct_orders(spark, odd_dir).select("order_id", "order_status", "amount")
    ) == row_multiset(
        [
            (-1, None, 3998),
            (-2, "\U0001f4e6", -1),
            (-3, "return pending", 0),
            (-4, "cancelled", 10**18),
        ]
    )


def test_staging_view_supports_predicate_pushdown_and_column_pruning(spark, sample_dir):
    jobs.stg_orders(spark, sample_dir)
    plan = get_executed_plan(
        spark.sql("SELECT order_id FROM stg_orders WHERE customer_id = 5")
    )
    assert "EqualTo(user_id,5)" in plan and "struct<id:bigint,user_id:bigint>" in plan


def test_rebuild_overwrites_table_and_writes_no_other_outputs(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = tmp_path / "out"
    add_source_file(data_dir, CUSTOMERS, [(1, "A", "B")])
    for order_count in (1, 2):
        add_source_file(data_dir, ORDERS, [(order_count, 1, DAY, "placed", at(0))])
        dim_df = jobs.dim_customers(spark, data_dir, str(output_dir))
        assert row_multiset(dim_df) == row_multiset(
            [(1, "A", "B", DAY, DAY, order_count)]
        )
    assert [path.name for path in output_dir.iterdir()] == ["dim_customers"]


def test_incremental_fct_orders_handles_early_payments_duplicates_and_null_id_batch(
    spark, tmp_path
):
    orders = [(1, 7, DAY, "placed", at(0)), (None, 7, DAY, "placed", APRIL)]
    orders += [*2 * [(2, None, None, None, JULY)], (3, 7, DAY, "", OCTOBER)]
    payments = [(2, 5, at(0)), (None, 9, APRIL), (1, None, JULY), (4, 9, JULY)]
    payments += 2 * [(2, 10, OCTOBER)]
    add_source_file(tmp_path, ORDERS, orders)
    add_source_file(
        tmp_path,
        PAYMENTS,
        [(0, order_id, None, None, cents, DAY, ts) for order_id, cents, ts in payments],
    )
    assert row_multiset(
        jobs.incremental_fct_orders(spark, str(tmp_path))
    ) == row_multiset(
        [
            (1, 7, DAY, "placed", 0, 3),
            (2, None, None, None, 25, 4),
            (3, 7, DAY, "", 0, 4),
        ]
    )


def test_customer_metrics_do_not_use_stale_facts(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    for order_id, amount in [(1, 5), (2, 7)]:
        add_source_file(data_dir, ORDERS, [(order_id, 1, DAY, "placed", at(0))])
        add_source_file(
            data_dir,
            PAYMENTS,
            [{"orderid": order_id, "amount": amount, "_batched_at": at(0)}],
        )
        if order_id == 1:
            jobs.fct_orders(spark, data_dir, output_dir)
    assert row_multiset(
        jobs.customer_metrics(spark, data_dir, output_dir)
    ) == row_multiset([(1, 2, 12)])


def test_each_settled_payment_is_counted_in_exactly_one_status_column(spark, tmp_path):
    payments = [(1, "pending", 1), (1, " SUCCESS ", 1), (2, None, 20), (3, "lost", 300)]
    payments += [*2 * [(None, "success", 4000)], (4, "Refund", -50), (5, "fail", 6)]
    rows = [
        (payment_id, 9, None, status, cents, DAY, at(i))
        for i, (payment_id, status, cents) in enumerate(payments)
    ]
    add_source_file(tmp_path, PAYMENTS, rows)
    (totals,) = jobs.settled_order_totals(spark, str(tmp_path)).collect()
    assert totals == (9, 8001, -50, 0, 6, 320, 7951)
    assert sum(totals[1:6]) == sum(cents for _, _, cents in payments[1:])


def test_dim_customers_pushes_customer_filter_down_to_orders_scan(spark, sample_dir):
    dim_df = create_shop_project(spark, sample_dir).select("dim_customers")
    assert "EqualTo(user_id,5)" in get_executed_plan(dim_df.filter("customer_id = 5"))


def test_incremental_append_skips_loaded_rows_and_full_refresh_rebuilds(
    spark, odd_dir, tmp_path
):
    job = jobs.incremental_append_payments
    output_dir = str(tmp_path)
    job(spark, odd_dir, output_dir, jobs.QUARTERS[:2])
    initial_files = read_parquet_bytes(output_dir)
    assert_matches_spec(job, job(spark, odd_dir, output_dir), odd_dir)
    assert initial_files.items() < read_parquet_bytes(output_dir).items()
    refreshed_df = job(spark, odd_dir, output_dir, full_refresh=True)
    assert row_multiset(refreshed_df.select("run_no")) == row_multiset(
        [(4,)] * len(odd_rows.PAYMENTS)
    )


def test_merge_respects_configured_keys_ordering_and_delete_flag(spark, tmp_path):
    rule = MergeRule(["shop", "item"], ["version"], delete_when="gone")
    table = Table(spark, str(tmp_path), keys=rule.natural_keys)
    batches = [
        [(1, 1, 1, False), (1, 2, 1, False), (1, 2, 2, True), (None, 1, 1, False)],
        [(2, 1, 1, False)],
        [(1, 1, 3, True), (1, 2, 3, None)],
    ]
    for batch_id, changes in enumerate(batches):
        batch_df = create_df(changes, "shop int, item int, version int, gone boolean")
        merge_batch(table, batch_df, rule, batch_id)
    assert row_multiset(table.read()) == row_multiset(
        [(1, 2, 3, None), (2, 1, 1, False)]
    )


@pytest.mark.parametrize("group_rows", ["2", "100"])
def test_change_counts_handle_nulls_duplicates_and_reinserted_orders(
    spark, tmp_path, configure, group_rows
):
    configure({MAX_GROUP_ROWS: group_rows})
    data_dir = str(tmp_path)
    job = jobs.merge_change_counts
    add_source_file(data_dir, ORDERS, [])
    assert row_multiset(job(spark, data_dir)) == row_multiset(
        (run_no, 0, 0, 0, 0, 0, 0) for run_no in range(1, 5)
    )

    orders = [(1, 7, DAY, "placed", at(0)), (1, 7, DAY, "cancelled", at(1))]
    orders += [(1, 7, DAY, "placed", JULY), (1, 7, DAY, "cancelled", OCTOBER)]
    orders += [(2, None, None, None, at(0)), (2, None, None, None, JULY)]
    orders += [*3 * [(3, 7, DAY, None, at(0))], (3, 7, DAY, "", OCTOBER)]
    add_source_file(data_dir, ORDERS, orders + 3 * [(None, 7, DAY, "placed", JULY)])
    assert sorted(job(spark, data_dir).collect()) == [
        (1, 6, 0, 2, 0, 0, 2),
        (2, 0, 2, 0, 0, 0, 2),
        (3, 5, 2, 1, 0, 0, 3),
        (4, 2, 3, 0, 1, 1, 2),
    ]
    assert job(spark, data_dir, jobs.QUARTERS[2:3]).collect() == [(3, 5, 0, 2, 0, 0, 2)]


def test_incremental_snapshot_matches_full_build(spark, tmp_path, caplog):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    job = jobs.snapshot_customer_tiers
    for start, end in [
        (datetime.min, at(0)),
        (at(0), OCTOBER),
        (OCTOBER, datetime.max),
    ]:
        extracts = [row for row in odd_rows.TIER_EXTRACTS if start <= row[2] < end]
        add_source_file(data_dir, TIER_EXTRACTS, extracts)
        assert_matches_spec(job, job(spark, data_dir, output_dir), data_dir)
    files_before_rerun = read_parquet_bytes(output_dir)
    assert row_multiset(job(spark, data_dir, output_dir)) == row_multiset(
        [
            (-1, at(-86400), at(0), None),
            (-1, at(0), APRIL, "silver"),
            (-1, APRIL, OCTOBER, "Silver"),
            (-1, OCTOBER, None, "silver"),
            (-4, at(0), None, "basic"),
        ]
    )
    assert read_parquet_bytes(output_dir) == files_before_rerun
    assert not caplog.text
    add_source_file(data_dir, TIER_EXTRACTS, [(-9, "gold", APRIL)])
    job(spark, data_dir, output_dir)
    assert "ignores 1 late rows" in caplog.text
