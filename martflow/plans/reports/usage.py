"""Reports on statement history, storage and compute credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import epoch_micros, micros_between
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.plans.audit.calls import filter_hook_calls
from martflow.plans.audit.statements import latest_attempts
from martflow.session import checkpoint

_HOUR_MICROS = 3_600_000_000
_BILLING_PERIOD_KEY = ("warehouse_name", "billed_from")


def get_recent_statements(history: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent statements, numbered newest first.

    The limit is applied before any query text is read.
    """
    detail_cols = (
        "origin",
        "start_time",
        "end_time",
        "warehouse_name",
        "query_text",
        "compilation_ms",
    )
    start_times = history.groupBy("query_id").agg(
        F.max("start_time").alias("start_time")
    )
    recent_keys = start_times.orderBy(F.desc("start_time"), "query_id").limit(limit)
    attempts = history.join(
        broadcast_if_small(recent_keys, limit), recent_keys.columns, "left_semi"
    )
    statements = latest_attempts(attempts)
    sortable_row = F.struct(
        -epoch_micros(F.col("start_time")), "query_id", *detail_cols, "rows_produced"
    )
    return (
        statements.agg(F.sort_array(F.collect_list(sortable_row)).alias("listed"))
        .select(F.posexplode("listed"))
        .selectExpr("pos + 1L AS list_position", "col.*")
        .select("query_id", "list_position", *detail_cols, "rows_produced")
    )


def summarize_statement_times(history: DataFrame, hook_calls: DataFrame) -> DataFrame:
    """Sum statement compilation and execution seconds by model and warehouse.

    A model dominated by compilation time does not benefit from a larger warehouse.
    """
    elapsed_micros = micros_between(F.col("start_time"), F.col("end_time"))
    compile_micros = F.least(
        F.expr("coalesce(compilation_ms, 0) * 1000"), elapsed_micros
    )
    return (
        _attribute_statements_to_models(history, hook_calls)
        .filter("node_id IS NOT NULL AND end_time > start_time")
        .groupBy("node_id", "warehouse_name")
        .agg(
            F.count("*").alias("statements"),
            (F.sum(compile_micros) / 1e6).alias("compile_seconds"),
            (F.sum(elapsed_micros - compile_micros) / 1e6).alias("execute_seconds"),
            (F.sum(compile_micros) / F.sum(elapsed_micros)).alias("compile_share"),
        )
    )


def attribute_credits(
    metering: DataFrame, history: DataFrame, hook_calls: DataFrame
) -> DataFrame:
    """Allocate each billing period's credits to statements in proportion to their runtime in it.

    The result has a ``model`` row per node, an ``other`` row for statements that built no model and
    an ``idle`` row for periods in which nothing ran. Together they add up to the metered credits.
    """
    periods = metering.select(
        "warehouse_name",
        epoch_micros(F.col("start_time")).alias("billed_from"),
        epoch_micros(F.col("end_time")).alias("billed_to"),
        F.expr("double(coalesce(credits_used, 0)) AS credits"),
    )
    statements = (
        _attribute_statements_to_models(history, hook_calls)
        .filter("end_time > start_time")
        .select(
            "warehouse_name",
            "node_id",
            epoch_micros(F.col("start_time")).alias("ran_from"),
            epoch_micros(F.col("end_time")).alias("ran_to"),
        )
    )
    node_usage = checkpoint(
        _compute_billing_overlaps(statements, periods)
        .groupBy(*_BILLING_PERIOD_KEY, "credits", "node_id")
        .agg(F.sum("micros").alias("micros"))
    )
    period_usage = node_usage.groupBy(*_BILLING_PERIOD_KEY).agg(
        F.sum("micros").alias("busy_micros")
    )
    allocations = skew_join(node_usage, period_usage, _BILLING_PERIOD_KEY).selectExpr(
        "node_id", "credits * (micros / busy_micros) AS credits"
    )
    idle_periods = periods.join(period_usage, list(_BILLING_PERIOD_KEY), "left_anti")

    def sum_credits(df: DataFrame, cost_kind: str) -> DataFrame:
        return df.selectExpr(
            f"'{cost_kind}'", "string(null)", "coalesce(sum(credits), 0D)"
        )

    return (
        allocations.filter("node_id IS NOT NULL")
        .groupBy(F.lit("model").alias("cost_kind"), "node_id")
        .agg(F.sum("credits").alias("credits"))
        .union(sum_credits(allocations.filter("node_id IS NULL"), "other"))
        .union(sum_credits(idle_periods, "idle"))
    )


def _attribute_statements_to_models(
    history: DataFrame, hook_calls: DataFrame
) -> DataFrame:
    """Return one row per statement, with the ``node_id`` of its latest ``model_end`` hook call."""
    query_nodes = (
        filter_hook_calls(hook_calls, "model_end", "query_id", "node_id")
        .groupBy("query_id")
        .agg(F.max_by("node_id", "call_id").alias("node_id"))
    )
    return latest_attempts(history).join(query_nodes, "query_id", "left")


def _compute_billing_overlaps(statements: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the overlap (``micros``) between statements and billing periods per clock hour.

    Binning both sides by hour turns the interval join into an equi-join on warehouse and hour,
    which also spreads a busy warehouse over many tasks. Statements are first clipped to the metered
    time range, so that an outlier timestamp cannot explode into a huge number of hourly rows.
    """
    bounds = periods.selectExpr("array(min(billed_from), max(billed_to))").scalar()
    clipped = statements.withColumns(
        {
            "ran_from": F.greatest("ran_from", bounds[0]),
            "ran_to": F.least("ran_to", bounds[1]),
        }
    )
    joined = skew_join(
        _explode_by_hour(clipped, "ran_from", "ran_to"),
        _explode_by_hour(periods, "billed_from", "billed_to"),
        ["warehouse_name", "hour"],
    )
    overlap_sql = f"""double(
        least(ran_to, billed_to, hour + {_HOUR_MICROS}) - greatest(ran_from, billed_from, hour))"""
    return joined.withColumn("micros", F.expr(overlap_sql)).filter("micros > 0")


def _explode_by_hour(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    hours_sql = f"sequence({start_col} - pmod({start_col}, {_HOUR_MICROS}), {end_col} - 1, {_HOUR_MICROS})"
    return df.selectExpr(
        "*", f"explode(if({start_col} < {end_col}, {hours_sql}, null)) AS hour"
    )
