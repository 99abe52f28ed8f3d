"""Tests for CSV ingestion, seed loading and the end-to-end customer mart pipeline."""

from datetime import date

import pytest

from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.ingest import jobs
from martflow.plans.shop.jobs import load_status_mapping
from martflow.sources import landing
from martflow.sources.catalog import LANDING_FILES, ORDERS, PAYMENTS, STATUS_MAPPING
from martflow.sources.landing import RawTable
from martflow.sources.tables import get_output_table
from tests import odd_rows
from tests.support import (
    add_source_file,
    assert_matches_spec,
    at,
    row_multiset,
    collect_task_metrics,
)

ACCEPTED_ROWS = [
    (2, 1, -1, date(2025, 3, 9), '"placed'),
    (4, None, None, None, None),
    (10, -(2**63), 7, date(2024, 2, 29), " a\rb "),
]


def accepted(table):
    return row_multiset(table.rows().drop("file_path", ORDERS.loaded_at))


def test_malformed_lines_are_quarantined_with_location_and_reason(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_BLOCK", 4)
    jobs.load_orders_csv(spark, odd_dir, str(tmp_path))
    table = RawTable(spark, str(tmp_path), ORDERS)
    assert accepted(table) == row_multiset(ACCEPTED_ROWS)
    rejected = {row.line_no: row for row in table.quarantine().collect()}
    assert {line_no: row.reason for line_no, row in rejected.items()} == {
        **dict.fromkeys([5, 8, 9, 12, 15], "bad id"),
        **dict.fromkeys([6, 7], "bad order_date"),
        11: "bad user_id",
        **dict.fromkeys([13, 14], "wrong field count"),
    }
    assert rejected[6][:3] == ("odd/orders.csv", 6, "2,-1,2025-02-29,placed")
    assert table.loaded_files().count() == 3


def test_rerun_loads_only_new_files(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    add_source_file(data_dir, LANDING_FILES, [])
    assert jobs.load_orders_csv(spark, data_dir, output_dir).isEmpty()
    initial_files = [("a", "orders", at(0), "h\n1,,,"), ("b", "orders", at(0), "h\n?")]
    add_source_file(data_dir, LANDING_FILES, initial_files)
    jobs.load_orders_csv(spark, data_dir, output_dir, loaded_at=at(1))
    add_source_file(data_dir, LANDING_FILES, [("late", "orders", at(-9), "h\n1,,,")])
    loaded_df = jobs.load_orders_csv(spark, data_dir, output_dir, loaded_at=at(2))
    assert row_multiset(
        loaded_df.select("file_path", ORDERS.loaded_at)
    ) == row_multiset([("a", at(1)), ("late", at(2))])
    assert RawTable(spark, output_dir, ORDERS).quarantine().count() == 1


def test_load_path_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure, tiny_groups
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    (tmp_path / "orders.csv").write_bytes(odd_rows.ORDER_FILE.encode())
    table = RawTable(spark, str(tmp_path / "out"), ORDERS)
    for _ in range(2):
        table.load_path(str(tmp_path / "*.csv"))
    assert accepted(table) == row_multiset(ACCEPTED_ROWS)
    assert table.quarantine().count() == 10


def test_files_with_special_characters_in_names_are_loaded_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_WRITE", 2)
    table = RawTable(spark, str(tmp_path), ORDERS)
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for filenames in (["it's.csv", 'a "b" [c].csv', "größe 100%.csv"], ["later.csv"]):
        for filename in filenames:
            (landing_dir / filename).write_text("header\n1,,,\n")
        table.load_path(str(landing_dir))
    assert accepted(table) == {(2, 1, None, None, None): 4}


def test_many_small_files_share_tasks_and_are_read_once(spark, tmp_path):
    table = RawTable(spark, str(tmp_path), ORDERS)
    landing_dir = tmp_path / "inbox"
    file_count = 2_000
    for order_id in range(file_count):
        (landing_dir / str(order_id)).mkdir(parents=True)
        (landing_dir / str(order_id) / "orders.csv").write_text(
            f"header\n{order_id},,,\n"
        )
    original_conf = spark.conf.getAll
    tasks = collect_task_metrics(lambda: table.load_path(str(landing_dir)))
    assert accepted(table) == row_multiset(
        (2, order_id, None, None, None) for order_id in range(file_count)
    )
    assert len(tasks) < file_count / 2
    # Each file contributes three scanned rows: one file listing entry and two lines.
    assert sum(task.scanned_rows for task in tasks) == 3 * file_count
    assert spark.conf.getAll == original_conf


def test_seed_preserves_special_values_and_is_unchanged_after_failed_load(
    spark, tmp_path
):
    seed_path = tmp_path / "statuses.csv"
    output_dir = str(tmp_path / "out")
    seed_path.write_bytes(b'status_code,status_display_name\n a\\ ,"b,""c""\nd"\n"",\n')
    expected = row_multiset([(" a\\ ", 'b,"c"\nd'), ("", None)])
    for _ in range(2):
        assert (
            row_multiset(load_status_mapping(spark, str(seed_path), output_dir))
            == expected
        )
    seed_path.write_text("wrong,header\na,b\n")
    with pytest.raises(Exception, match="header"):
        load_status_mapping(spark, str(seed_path), output_dir)
    assert (
        row_multiset(get_output_table(spark, output_dir, STATUS_MAPPING.table).read())
        == expected
    )


def test_pipeline_resumes_after_interruption_between_loads(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    jobs.load_orders_csv(spark, odd_dir, output_dir)
    mart_df = jobs.files_to_customer_mart(
        spark, odd_dir, output_dir, run_id="r", loaded_at=at(5)
    )

    assert_matches_spec(jobs.files_to_customer_mart, mart_df, odd_dir)
    assert row_multiset(
        spark.table("stg_payments").select("_batched_at")
    ) == row_multiset([(at(5),)] * 2)
    assert RawTable(spark, output_dir, PAYMENTS).quarantine().count() == 1
    outcomes_df = get_output_table(spark, output_dir, "data_test_outcomes").read()
    assert row_multiset(outcomes_df.select("run_id", "status")) == {
        ("r", "fail"): 6,
        ("r", "pass"): 1,
    }
    status_counts_df = (
        open_audit_log(spark, output_dir)
        .read()
        .groupBy("record_type", "execution_status_name")
        .count()
    )
    assert row_multiset(status_counts_df) == row_multiset(
        [("JOB", "SUCCESS", 1), ("MODEL", "SUCCESS", 4)]
    )
