"""Dimension, fact and aggregate models built on the staging models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.incremental import MergeRule
from martflow.operators.joins import fan_out_join, skew_join
from martflow.operators.ordered import as_of_join
from martflow.operators.rows import union_all
from martflow.operators.skew import find_hot_groups

# Keep the most recently loaded version of an order or payment. Other sort keys are tie-breakers.
ORDER_DEDUP_RULE = MergeRule(
    natural_keys=["order_id"],
    sort_keys=["_etl_loaded_at", "order_status", "customer_id", "order_date"],
    untracked=["_etl_loaded_at"],
)
PAYMENT_DEDUP_RULE = MergeRule(
    natural_keys=["payment_id"],
    sort_keys=[
        "_batched_at",
        "payment_status",
        "amount",
        "order_id",
        "payment_method",
        "created_at",
    ],
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status")

_TOTAL_NAME_BY_PAYMENT_STATUS = {
    "success": "paid",
    "refund": "refunded",
    "pending": "pending",
    "fail": "failed",
}


def aggregate_customer_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first and latest order dates and count of rows with an order ID."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
    )


def dim_customers(customers: DataFrame, order_summary: DataFrame) -> DataFrame:
    """Left join customers to the output of :func:`aggregate_customer_orders`.

    Customers without orders get null dates and a count of 0. Orders are pre-aggregated, so even the
    guest-checkout hot key is a single row. The join reuses the aggregation's shuffle, and customer
    filters are pushed down to both scans. Rows with a null ID may be numerous and bypass the join.
    """
    joined = customers.filter("customer_id IS NOT NULL").join(
        order_summary, "customer_id", "left"
    )
    all_customers = union_all([joined, customers.filter("customer_id IS NULL")])
    return all_customers.fillna(0, ["number_of_orders"])


def compute_order_totals(payments: DataFrame) -> DataFrame:
    """Sum ``amount`` per order, including refunds and unsettled payments."""
    return payments.groupBy("order_id").agg(F.sum("amount").alias("amount"))


def compute_settled_order_totals(payments: DataFrame) -> DataFrame:
    """Sum paid, refunded, pending and failed cents per order, using each payment's latest version.

    :func:`compute_order_totals` does not deduplicate, so it also counts a settled payment's earlier
    pending row. Here, statuses are trimmed and lowercased; unknown or null ones count as ``other``.
    Rows with a null payment ID cannot be deduplicated, so each counts as a separate payment.
    """
    known_statuses_sql = ", ".join(
        f"'{status}'" for status in _TOTAL_NAME_BY_PAYMENT_STATUS
    )
    predicates = {
        name: f"state = '{status}'"
        for status, name in _TOTAL_NAME_BY_PAYMENT_STATUS.items()
    }
    predicates["other"] = f"(state IN ({known_statuses_sql})) IS NOT TRUE"
    sum_exprs = (
        F.expr(f"coalesce(sum(amount) FILTER (WHERE {predicate}), 0) AS {name}")
        for name, predicate in predicates.items()
    )
    latest_payments = PAYMENT_DEDUP_RULE.winners(payments).union(
        payments.filter("payment_id IS NULL")
    )
    grouped = latest_payments.withColumn(
        "state", F.lower(F.trim("payment_status"))
    ).groupBy("order_id")
    return grouped.agg(*sum_exprs).withColumn("net_amount", F.expr("paid + refunded"))


def fct_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's latest version with its payment total in cents, defaulting to 0."""
    latest_orders = ORDER_DEDUP_RULE.winners(orders).select(*ORDER_COLUMNS)
    return latest_orders.join(
        compute_order_totals(payments), "order_id", "left"
    ).fillna(0, ["amount"])


def customer_metrics(facts: DataFrame) -> DataFrame:
    """Compute order count and total spend per customer.

    The fact table has one row per order, so no distinct count is needed.
    """
    return facts.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"), F.sum("amount").alias("total_spent")
    )


def customer_names(customers: DataFrame) -> DataFrame:
    """Return the full name for each customer row, or null if the first or last name is null."""
    return customers.selectExpr(
        "customer_id", "first_name || ' ' || last_name AS customer_name"
    )


def enrich_orders(
    orders: DataFrame,
    names: DataFrame,
    status_mapping: DataFrame,
    tier_history: DataFrame,
) -> DataFrame:
    """Add customer name and status label to orders, with one row per customer tier version.

    Names and tiers are joined first, so that orders are joined on customer only once. Versions
    with the same tier are collapsed into one row with a count and exploded after the last shuffle.
    """
    join_keys = ["customer_id"]
    names = names.filter("customer_id IS NOT NULL")
    tier_counts = tier_history.groupBy(*join_keys, "tier").agg(
        F.count("*").alias("versions")
    )
    if find_hot_groups(names, join_keys) is None:
        with_profile = skew_join(
            orders, names.join(tier_counts, join_keys, "full"), join_keys, "left"
        )
    else:
        # Spark cannot split skewed partitions in a full outer join, so a hot key needs two joins.
        with_profile = skew_join(
            fan_out_join(orders, names, join_keys), tier_counts, join_keys, "left"
        )
    labels = status_mapping.selectExpr(
        "status_code AS order_status", "status_display_name"
    )
    return (
        skew_join(with_profile, labels, ["order_status"], "left")
        .selectExpr("*", "explode(sequence(1, coalesce(versions, 1)))")
        .selectExpr(*ORDER_COLUMNS, "customer_name", "status_display_name", "tier")
        .withColumnRenamed("tier", "historical_tier")
    )


def orders_with_tier_as_of(orders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Join each order row to its customer's latest tier extract on or before the order date."""
    return as_of_join(
        orders.select("order_id", "customer_id", "order_date"),
        extracts.withColumn("order_date", F.col("extracted_at").cast("date")),
        keys=["customer_id"],
        time="order_date",
        values=["extracted_at", "tier"],
    ).select("order_id", "customer_id", "order_date", "tier", "extracted_at")
