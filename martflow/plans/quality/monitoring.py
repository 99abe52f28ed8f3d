"""Daily quality metrics, source reconciliation, column profiling and audit log consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.sketches import distinct_sketch
from martflow.operators.joins import anti_join, skew_join
from martflow.operators.ordered import split_by_group_size
from martflow.operators.rows import union_all
from martflow.operators.skew import estimate_group_sizes
from martflow.plans.audit.records import LOG_KEY, RUN, STATUS, current_rows
from martflow.plans.shop.staging import ORDER_STATUSES


def summarize_quality_by_load_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count order rows, violations of each test and late-arriving rows by load date."""
    orders = orders.withColumn("load_date", F.col("_etl_loaded_at").cast("date"))
    daily_metrics = orders.groupBy("load_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(order_id) AS with_id"),
        F.count_if(~F.col("order_status").isin(*ORDER_STATUSES)).alias("bad_statuses"),
        F.expr("count_if(datediff(load_date, order_date) > 1) AS late_rows"),
    )
    orphan_counts = (
        anti_join(orders.filter("customer_id IS NOT NULL"), customers, ["customer_id"])
        .groupBy("load_date")
        .agg(F.count("*").alias("orphans"))
    )
    orders_with_id = orders.filter("order_id IS NOT NULL")
    first_loads = union_all(
        split_df.groupBy("order_id").agg(F.min("load_date").alias("load_date"))
        for split_df in split_by_group_size(
            orders_with_id,
            ["order_id"],
            estimate_group_sizes(orders_with_id, ["order_id"]),
        )
    )
    new_id_counts = first_loads.groupBy("load_date").agg(F.count("*").alias("new_ids"))
    daily_metrics = skew_join(
        daily_metrics, orphan_counts, ["load_date"], "left", match_nulls=True
    )
    return daily_metrics.join(new_id_counts, "load_date", "left").selectExpr(
        "load_date",
        "row_count",
        "row_count - with_id AS null_ids",
        "with_id - coalesce(new_ids, 0) AS repeated_ids",
        "bad_statuses",
        "coalesce(orphans, 0) AS orphans",
        "late_rows",
    )


def reconcile_order_ids(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order IDs present in only one of the two sources, using a single aggregation."""
    tagged_orders = orders.selectExpr(
        "order_id", "true AS is_order", "_etl_loaded_at AS loaded"
    )
    combined_df = tagged_orders.unionByName(
        payments.selectExpr(
            "order_id", "false AS is_order", "_batched_at AS loaded", "amount"
        ),
        allowMissingColumns=True,
    )
    finding_expr = "CASE count_if(is_order) WHEN 0 THEN 'no_order' WHEN count(*) THEN 'no_payment' END"
    return (
        combined_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr(f"{finding_expr} AS finding"),
            F.expr("count(*) AS row_count"),
            F.expr("min(loaded) AS first_loaded_at"),
            F.expr("sum(amount) AS amount"),
        )
        .filter("finding IS NOT NULL")
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one scan."""
    profiles = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(`{column}` IS NULL) AS null_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_count"),
        )
        for column in df.columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(
        F.lit(table_name).alias("table_name"), F.inline("profiles")
    )


def find_log_inconsistencies(log_df: DataFrame) -> DataFrame:
    """Count audit log violations by run and rule.

    The rules cover duplicate keys, models without a job record, and models still marked as running
    after their job finished.
    """
    key_stats = (
        current_rows(log_df)
        .groupBy(*LOG_KEY)
        .agg(
            F.expr("count(*) AS key_rows"),
            F.expr(
                f"count_if({STATUS} = 'RUNNING' AND record_type = 'MODEL') AS running"
            ),
            F.expr(
                f"bool_or({STATUS} IN ('SUCCESS', 'FAILED') AND record_type = 'JOB') AS closed"
            ),
        )
    )
    rules = {
        "repeated_key": "count_if(key_rows > 1)",
        "no_job": "if(bool_or(record_type = 'JOB'), 0, sum(key_rows))",
        "left_running": "if(bool_or(closed), sum(running), 0)",
    }
    violations_by_run = key_stats.groupBy(RUN).agg(
        *(F.expr(count_expr).alias(rule) for rule, count_expr in rules.items())
    )
    return violations_by_run.unpivot(
        RUN, list(rules), "rule_name", "violations"
    ).filter("violations > 0")
