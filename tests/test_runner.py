"""Tests for audited runs: log contents and timing, failures, restarts and row counts."""

import pytest

from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.audit.records import ENDED, STARTED, STATUS, filter_log
from martflow.plans.audit.runner import restart, run_models
from martflow.plans.project import Model, Project
from martflow.plans.reports import runs
from martflow.plans.reports.jobs import job_timeline
from martflow.plans.shop import jobs
from martflow.sources.catalog import CUSTOMERS, ORDERS, PAYMENTS, TIER_EXTRACTS
from martflow.sources.tables import get_output_table
from tests import odd_rows
from tests.support import add_source_file, at, row_multiset, read_parquet_bytes


@pytest.fixture
def log(spark, tmp_path):
    return open_audit_log(spark, str(tmp_path))


@pytest.fixture
def project_of(spark, tmp_path):
    def create_project(*models, size=3):
        return Project(
            spark, "demo", models, lambda _: spark.range(size), str(tmp_path)
        )

    return create_project


def unchanged(rows):
    return rows


def test_nightly_run_logs_row_counts_dependencies_and_ordered_timestamps(
    spark, odd_dir, log, tmp_path
):
    audit_df = jobs.audited_model_run(spark, odd_dir, log_location=log.table.location)
    customer_count, order_count, payment_count = map(
        len, (odd_rows.CUSTOMERS, odd_rows.ORDERS, odd_rows.PAYMENTS)
    )
    builds_df = audit_df.select(
        "model_name", "execution_type_name", "source_data_cnt", "parents"
    )
    assert row_multiset(builds_df) == row_multiset(
        [
            (
                None,
                "DBT_JOB_RUN",
                2 * customer_count + order_count + payment_count,
                None,
            ),
            ("stg_customers", "VIEW_REFRESH", customer_count, "shop.customers"),
            ("stg_orders", "VIEW_REFRESH", order_count, "shop.orders"),
            ("stg_payments", "VIEW_REFRESH", payment_count, "billing.payments"),
            (
                "dim_customers",
                "TRUNCATE_FULL_LOAD",
                customer_count,
                "stg_customers,stg_orders",
            ),
        ]
    )
    rows_by_model = {row.model_name: row for row in audit_df.collect()}
    statuses_df = audit_df.select("process_step_id", STATUS, "execution_completed_ind")
    assert row_multiset(statuses_df) == {("JOB_nightly", "SUCCESS", "Y"): 5}
    job_row = rows_by_model.pop(None)
    mart_row = rows_by_model["dim_customers"]
    assert all(
        job_row[STARTED] < row[STARTED] < row[ENDED] < job_row[ENDED]
        for row in rows_by_model.values()
    )
    assert (
        max(rows_by_model["stg_customers"][ENDED], rows_by_model["stg_orders"][ENDED])
        < mart_row[STARTED]
    )

    events = (
        job_timeline(spark, str(tmp_path), run_id="nightly")
        .orderBy("event_no")
        .collect()
    )
    expected_steps = [
        "JOB_START",
        *["MODEL_START", "MODEL_COMPLETE"] * 4,
        "JOB_COMPLETE",
    ]
    assert [event.step_type for event in events] == expected_steps
    completion_events = (
        runs.get_model_timeline(log.read()).filter("step_number = 2").collect()
    )
    assert len({event.query_id for event in completion_events}) == 4


def test_running_status_is_logged_before_model_is_built(project_of, log):
    captured_rows = []

    def capture_audit_trail(rows):
        captured_rows.extend(
            runs.get_audit_trail(log.read())
            .select("model_name", STATUS, "parents")
            .collect()
        )
        return rows

    run_models(project_of(Model("peeking", capture_audit_trail, [ORDERS])), log, "r")
    assert row_multiset(captured_rows) == row_multiset(
        [(None, "RUNNING", None), ("peeking", "RUNNING", "shop.orders")]
    )


def test_failure_skips_only_downstream_models_and_restart_builds_remaining(
    project_of, log, tmp_path
):
    def create_project(transform):
        return project_of(
            Model("fragile", transform, [ORDERS], "table"),
            Model("inlined", unchanged, ["fragile"], "ephemeral"),
            Model("dependent", unchanged, ["inlined"], "table"),
            Model("unrelated", unchanged, [ORDERS], "table"),
        )

    failing_project = create_project(
        lambda rows: rows.selectExpr("if(id = 2, raise_error('bad row'), id) AS id")
    )
    results = run_models(failing_project, log, "first")
    assert list(results.values()) == ["error", "skipped", "skipped", "success"]
    assert not failing_project.table("fragile").exists()
    outcomes = {
        row.model_name: row for row in runs.get_run_outcomes(log.read()).collect()
    }
    assert set(outcomes) == {None, "fragile", "unrelated"}
    assert "bad row" in outcomes["fragile"].error_message
    assert outcomes[None][3:] == ("FAILED", None, 3, 4, 2)
    first_run_log = row_multiset(log.read())
    first_run_files = read_parquet_bytes(tmp_path / "unrelated")

    results = restart(create_project(unchanged), log, "second", ["first"])
    assert results == dict.fromkeys(["fragile", "inlined", "dependent"], "success")
    assert row_multiset(filter_log(log.read(), "first")) == first_run_log
    assert read_parquet_bytes(tmp_path / "unrelated") == first_run_files
    assert not (
        tmp_path / "inlined"
    ).exists() and not failing_project.spark.catalog.tableExists("inlined")


def test_incremental_model_logs_only_new_rows_as_inserted(project_of, log):
    model = Model("growing", unchanged, [ORDERS], "incremental", cursor="id")
    run_models(project_of(model, size=3), log, "1")
    run_models(project_of(model, size=5), log, "2")
    run_models(project_of(model, size=4), log, "3", full_refresh=True)
    log_df = filter_log(log.read(), model="growing")
    assert row_multiset(
        log_df.select("execution_type_name", "rows_inserted", "source_data_cnt")
    ) == row_multiset(
        [
            ("INCREMENTAL_LOAD", 3, 3),
            ("INCREMENTAL_LOAD", 2, 5),
            ("TRUNCATE_FULL_LOAD", 4, 4),
        ]
    )


def test_run_without_models_logs_one_successful_job_row(project_of, log):
    run_models(project_of(), log, "r")
    (job_row,) = runs.get_run_outcomes(log.read()).collect()
    assert job_row == ("JOB_r", "JOB", None, "SUCCESS", None, None, 0, 0)


def test_finished_run_id_cannot_be_reused(project_of, log):
    for expected_run_id in ("r", "r_2", "r_3"):
        assert log.unused_run_id("r") == expected_run_id
        run_models(project_of(), log, expected_run_id)
    with pytest.raises(ValueError, match="finished before"):
        run_models(project_of(), log, "r")


def test_backfill_rerun_preserves_counts_and_logs_only_new_changes(spark, tmp_path):
    def run_backfill():
        data_dir = str(tmp_path)
        log_df = jobs.audited_incremental_runs(
            spark, data_dir, data_dir, jobs.QUARTERS[2:]
        )
        return row_multiset(
            log_df.select("process_step_id", "rows_inserted", "source_data_cnt")
        )

    add_source_file(tmp_path, ORDERS, [(1, 1, None, "placed", at(0))])
    initial_counts = run_backfill()
    assert initial_counts == row_multiset(
        [("JOB_backfill_3", 1, 1), ("JOB_backfill_4", 0, 1)]
    )
    add_source_file(tmp_path, ORDERS, [(2, 1, None, "placed", odd_rows.OCTOBER)])
    assert run_backfill() == initial_counts + row_multiset([("JOB_backfill_4_2", 1, 2)])


def test_rerun_refreshes_seed_and_snapshot_before_building_models(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    seed_path = tmp_path / "labels.csv"
    add_source_file(data_dir, CUSTOMERS, [(1, "A", "B")])
    add_source_file(data_dir, ORDERS, [(1, 1, None, "placed", at(0))])
    for label, tier, seconds in [("Placed", "basic", 0), ("Ordered", "gold", 1)]:
        seed_path.write_text(f"status_code,status_display_name\nplaced,{label}\n")
        add_source_file(data_dir, TIER_EXTRACTS, [(1, tier, at(seconds))])
        dependencies = jobs.build_enriched_orders(
            spark, str(seed_path), data_dir, output_dir
        ).collect()
    enriched_rows = (
        get_output_table(spark, output_dir, "enriched_orders").read().collect()
    )
    assert row_multiset(row[4:] for row in enriched_rows) == row_multiset(
        ("A B", "Ordered", t) for t in ("basic", "gold")
    )
    assert {row.source_type for row in dependencies} == {
        "source",
        "ref",
        "seed",
        "snapshot",
    }
    assert len(dependencies) == 6 and not spark.catalog.tableExists("customer_names")


def test_release_publishes_only_marts_that_pass_data_tests(spark, tmp_path, log):
    add_source_file(tmp_path, PAYMENTS, [])
    for order_id in (1, 2):
        add_source_file(tmp_path, CUSTOMERS, [(1, "A", "B")])
        add_source_file(tmp_path, ORDERS, [(order_id, 1, None, "placed", at(0))])
        outcomes_df = jobs.release_marts(spark, str(tmp_path), str(tmp_path))
    count_columns = ("rows_before", "rows_built", "rows_after")
    assert row_multiset(
        outcomes_df.select("model_name", "outcome", *count_columns)
    ) == row_multiset(
        [("dim_customers", "held", 1, 2, 1), ("fct_orders", "published", 1, 2, 2)]
    )
    assert (
        get_output_table(spark, str(tmp_path), "dim_customers")
        .read()
        .first()
        .number_of_orders
        == 1
    )
    failed_df = log.read().filter(f"{STATUS} = 'FAILED'")[
        "process_step_id", "model_name"
    ]
    assert row_multiset(failed_df) == row_multiset(
        [("JOB_release_2", None), ("JOB_release_2", "dim_customers")]
    )


def test_invalid_model_definitions_and_selections_are_rejected(project_of, log):
    with pytest.raises(ValueError, match="after its parent"):
        project_of(Model("child", unchanged, ["missing"]))
    with pytest.raises(ValueError, match="cursor"):
        Model("growing", unchanged, [ORDERS], "incremental")
    with pytest.raises(ValueError, match="no models"):
        run_models(project_of(), log, "r", only=["missing"])
