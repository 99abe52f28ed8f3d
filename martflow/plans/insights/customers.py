"""Customer activity estimates and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.sketches import distinct_sketch
from martflow.operators.clustering import assign_clusters
from martflow.session import checkpoint


def estimate_customer_activity(orders: DataFrame) -> DataFrame:
    """Count order rows and estimate distinct customers and orders, per month and for ``all`` time.

    The all-time row merges the monthly HLL sketches, so orders are read once and never shuffled.
    """
    monthly_sketches = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_rows"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch("order_id").alias("orders"),
        )
    )
    estimates = (
        F.expr("coalesce(sum(order_rows), 0) AS order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_count"),
    )
    by_month = monthly_sketches.groupBy(F.expr("left(string(month), 7) AS period")).agg(
        *estimates
    )
    return by_month.union(monthly_sketches.agg(F.lit("all"), *estimates))


def segment_customers(orders: DataFrame, as_of: date, num_segments: int) -> DataFrame:
    """Cluster customers active in the year before ``as_of`` by order count, recency and tenure."""
    end = F.lit(as_of)
    in_year = (F.col("order_date") >= F.add_months(end, -12)) & (
        F.col("order_date") < end
    )
    profiles = checkpoint(
        orders.filter(in_year)
        .dropna(subset=["order_id", "customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.datediff(end, F.max("order_date")).cast("bigint").alias("recency_days"),
            F.datediff(end, F.min("order_date")).cast("bigint").alias("tenure_days"),
        )
    )
    # Log-transform the long-tailed order counts so guest checkout does not dominate the scale.
    features = [F.log("order_count"), F.col("recency_days"), F.col("tenure_days")]
    return assign_clusters(profiles, features, num_segments, "segment")
