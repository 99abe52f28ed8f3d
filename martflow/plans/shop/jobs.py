"""Jobs that build the shop's models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.defaults import HALF_YEAR_RUNS, QUARTERLY_CUTOFFS
from martflow.operators import incremental, snapshots
from martflow.operators.incremental import Batch, MergeRule
from martflow.operators.progress import pending_steps
from martflow.operators.rows import union_all
from martflow.plans.audit.jobs import open_audit_log
from martflow.plans.audit.records import ROW_ID, RUN, STATUS, model_rows, filter_log
from martflow.plans.audit.runner import run_models
from martflow.plans.audit.store import AuditLog
from martflow.plans.project import Model
from martflow.plans.quality.gates import OnFailure, release
from martflow.plans.reports.runs import model_sources, summarize_runs, get_audit_trail
from martflow.plans.shop import marts, staging
from martflow.plans.shop.models import (
    CUSTOMER_MART_MODELS,
    MART_QUALITY_GATES,
    create_enrichment_project,
    create_shop_project,
)
from martflow.plans.shop.order_facts import OrderFacts
from martflow.session import resolve_output_dir
from martflow.sources.catalog import (
    CUSTOMERS,
    EXECUTION_LOG,
    ORDERS,
    PAYMENTS,
    STATUS_MAPPING,
    TIER_EXTRACTS,
)
from martflow.sources.seeds import load_seed
from martflow.sources.tables import get_output_table

QUARTERS = tuple(incremental.batches_from_cutoffs(QUARTERLY_CUTOFFS))
ORDER_MERGE_RULE = replace(
    marts.ORDER_DEDUP_RULE, delete_when="order_status = 'cancelled'"
)

_TIER_SNAPSHOT_CONFIG = {
    "keys": ["customer_id"],
    "tracked": ["tier"],
    "time": "extracted_at",
}


def _read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.orders(ORDERS.read(spark, data_dir))


def _read_staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.payments(PAYMENTS.read(spark, data_dir))


def _stage_orders_through_batch(run: Batch, raw_orders: DataFrame) -> DataFrame:
    return staging.orders(raw_orders).filter(run.with_earlier().holds(ORDERS.loaded_at))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_customers`` view of raw customers with business column names."""
    return create_shop_project(spark, data_dir).build("stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_orders`` view of raw orders with business column names."""
    return create_shop_project(spark, data_dir).build("stg_orders")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_payments`` view of raw payments with amounts in cents and dollars."""
    return create_shop_project(spark, data_dir).build("stg_payments")


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by customer ID, including IDs missing from the customer dimension."""
    return marts.aggregate_customer_orders(_read_staged_orders(spark, data_dir))


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, clustered by customer ID for lookups."""
    return create_shop_project(spark, data_dir, output_dir).build("dim_customers")


def fct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact table with each order's latest version and payment total."""
    return create_shop_project(spark, data_dir, output_dir).build("fct_orders")


def settled_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each order's payments by status, using only the latest version of each payment."""
    return marts.compute_settled_order_totals(_read_staged_payments(spark, data_dir))


def customer_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh order count and spend per customer, after the order fact table if it exists."""
    return create_shop_project(spark, data_dir, output_dir).refresh("customer_metrics")


def audited_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "nightly",
    log_location: str | None = None,
) -> DataFrame:
    """Build the staging views and customer mart in one audited run and return its audit trail.

    If a run with this ID has already finished, the new run is logged as ``<run_id>_2``, and so on.
    """
    project = create_shop_project(spark, data_dir, output_dir)
    log = (
        AuditLog(spark, log_location)
        if log_location
        else open_audit_log(spark, project.folder)
    )
    run_id = log.unused_run_id(run_id)
    run_models(project, log, run_id, only=CUSTOMER_MART_MODELS)
    return get_audit_trail(filter_log(log.read(), run_id))


def audited_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Batch] = QUARTERS,
) -> DataFrame:
    """Backfill current orders in audited runs and return their insert, update and delete counts.

    Each run merges changes loaded after the table's high-water mark and before the run's cutoff.
    A finished run is left unchanged; a follow-up run is logged only if there are new changes.
    """
    output_path = resolve_output_dir(spark, output_dir)
    log = open_audit_log(spark, output_path)
    model_name = "merged_orders"
    cursor = ORDERS.loaded_at
    for run in runs:
        stage_orders = partial(_stage_orders_through_batch, run)
        model = Model(
            model_name,
            stage_orders,
            [ORDERS],
            "incremental",
            cursor=cursor,
            merge=ORDER_MERGE_RULE,
        )
        project = create_shop_project(spark, data_dir, output_path, [model])
        base_run_id = f"backfill_{run.number}"
        run_id = log.unused_run_id(base_run_id)
        if run_id == base_run_id or project.has_new_rows(model_name):
            run_models(project, log, run_id)
    return model_rows(filter_log(log.read(), model=model_name)).select(
        RUN, STATUS, "rows_inserted", "rows_updated", "rows_deleted", "source_data_cnt"
    )


def build_and_report_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_location: str | None = None,
    runs: Mapping[str, datetime | None] = HALF_YEAR_RUNS,
) -> DataFrame:
    """Run customer mart builds, record them in the existing log and summarize all logged runs.

    Args:
        runs: Mapping of run ID to the exclusive load-time cutoff for its orders.
            Runs that have already finished are skipped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    log = (
        AuditLog(spark, log_location)
        if log_location
        else open_audit_log(spark, output_path)
    )
    log.adopt(EXECUTION_LOG.read(spark, data_dir))
    for run_id, loaded_before in runs.items():
        if not log.has_finished(run_id):
            project = create_shop_project(
                spark, data_dir, output_path, loaded_before=loaded_before
            )
            run_models(
                project,
                log,
                run_id,
                only=("stg_customers", "stg_orders", "dim_customers"),
            )
    return summarize_runs(log.read())


def build_enriched_orders(
    spark: SparkSession,
    status_csv: str,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "enrichment",
) -> DataFrame:
    """Build ``enriched_orders`` in an audited run and return one row per model and direct parent.

    The run first reloads the status labels from ``status_csv`` and updates the tier snapshot.
    """
    project = create_enrichment_project(spark, data_dir, status_csv, output_dir)
    log = open_audit_log(spark, project.folder)
    run_id = log.unused_run_id(run_id)
    run_models(project, log, run_id)
    outcome_cols = ("execution_type_name", STATUS, "source_data_cnt")
    return model_sources(filter_log(log.read(), run_id), outcome_cols).drop(ROW_ID, RUN)


def release_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "release",
    on_failure: OnFailure = "enforce",
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Rebuild the marts, publish those that pass their quality tests and return each outcome.

    With ``on_failure="warn"``, a mart is published even if its tests fail.
    """
    project = create_shop_project(
        spark, data_dir, output_dir, loaded_before=loaded_before
    )
    log = open_audit_log(spark, project.folder)
    models = (*CUSTOMER_MART_MODELS, "fct_orders")
    return release(
        project,
        log,
        log.unused_run_id(run_id),
        MART_QUALITY_GATES,
        on_failure,
        only=models,
    )


def publish_tested_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the marts as of midyear with tests in warn mode, then in full with tests enforced."""
    output_path = resolve_output_dir(spark, output_dir)
    run_configs = zip(HALF_YEAR_RUNS.items(), ("warn", "enforce"))
    return union_all(
        release_marts(
            spark, data_dir, output_path, f"release_{name}", on_failure, loaded_before
        ).selectExpr(
            f"{run_no}L AS run_no",
            "model_name",
            "rows_before",
            "rows_built",
            "filter(tests, test -> test.test_name = 'not_null')[0].failures AS null_keys",
            "filter(tests, test -> test.test_name = 'unique')[0].failures AS repeated_keys",
            "outcome",
            "rows_after",
            "published_total",
        )
        for run_no, ((name, loaded_before), on_failure) in enumerate(
            run_configs, start=1
        )
    )


def load_status_mapping(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the status lookup from a CSV file and register the ``seed_status_mapping`` view."""
    table = get_output_table(
        spark, output_dir, STATUS_MAPPING.table, STATUS_MAPPING.schema
    )
    load_seed(csv_path, table).createOrReplaceTempView("seed_status_mapping")
    return spark.table("seed_status_mapping")


def snapshot_customer_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new loyalty extracts into the SCD Type 2 history of customer tiers."""
    location = f"{resolve_output_dir(spark, output_dir)}/customer_tier_history"
    extracts = TIER_EXTRACTS.read(spark, data_dir)
    return snapshots.update_snapshot(location, extracts, **_TIER_SNAPSHOT_CONFIG)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history, with validity intervals based on load time."""
    orders = _read_staged_orders(spark, data_dir)
    return snapshots.versions(orders, ["order_id"], ["order_status"], ORDERS.loaded_at)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer name, status label and every historical tier to the orders."""
    return marts.enrich_orders(
        _read_staged_orders(spark, data_dir),
        marts.customer_names(staging.customers(CUSTOMERS.read(spark, data_dir))),
        STATUS_MAPPING.read(spark, data_dir),
        snapshots.find_version_starts(
            TIER_EXTRACTS.read(spark, data_dir), **_TIER_SNAPSHOT_CONFIG
        ),
    )


def orders_with_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's tier as of the order date."""
    extracts = TIER_EXTRACTS.read(spark, data_dir)
    return marts.orders_with_tier_as_of(_read_staged_orders(spark, data_dir), extracts)


def incremental_append_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Batch] = QUARTERS,
    full_refresh: bool = False,
) -> DataFrame:
    """For each run, append the payments loaded after the table's high-water mark.

    Each run reads all rows loaded before its cutoff. With ``full_refresh``, only the last run is
    executed and it rebuilds the table.
    """
    table = get_output_table(spark, output_dir, "payments")
    payments = _read_staged_payments(spark, data_dir).select(
        "payment_id", "order_id", "amount", "created_at", PAYMENTS.loaded_at
    )
    for run in runs[-1:] if full_refresh else runs:
        loaded_payments = payments.filter(run.with_earlier().holds(PAYMENTS.loaded_at))
        with_run_no = loaded_payments.withColumn(
            "run_no", F.lit(run.number).cast("bigint")
        )
        incremental.append_new_rows(
            table, with_run_no, PAYMENTS.loaded_at, full_refresh
        )
    return table.read()


def incremental_merge_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: Sequence[Batch] = QUARTERS,
    rule: MergeRule = ORDER_MERGE_RULE,
) -> DataFrame:
    """Merge order changes loaded since the last run into the ``current_orders`` table."""
    table = get_output_table(
        spark, output_dir, "current_orders", keys=rule.natural_keys
    )
    for step in pending_steps(
        table, {ORDERS.loaded_at: _read_staged_orders(spark, data_dir)}, batches
    ):
        changes = step.rows[0].drop("batch_no")
        if step.rebuilds:
            table.replace(rule.winners(changes).filter(~rule.deletes()), step.number)
        else:
            incremental.merge_batch(table, changes, rule, step.number)
    return table.read()


def merge_change_counts(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Batch] = QUARTERS,
    rule: MergeRule = ORDER_MERGE_RULE,
) -> DataFrame:
    """Count the orders that each batch of changes inserts, updates and deletes."""
    orders = _read_staged_orders(spark, data_dir)
    return incremental.count_changes_by_batch(orders, rule, batches, ORDERS.loaded_at)


def incremental_fct_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: Sequence[Batch] = QUARTERS,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert orders and payments loaded since the last run into the order fact table."""
    facts = OrderFacts(spark, f"{resolve_output_dir(spark, output_dir)}/order_facts")
    inputs = {
        ORDERS.loaded_at: _read_staged_orders(spark, data_dir),
        PAYMENTS.loaded_at: _read_staged_payments(spark, data_dir),
    }
    for step in pending_steps(facts.table, inputs, batches, full_refresh):
        write_batch = facts.rebuild if step.rebuilds else facts.add_batch
        write_batch(*step.rows, step.number)
    return facts.read()
