"""Streaming table definitions for the shop data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.incremental import MergeRule, merge_late_batch
from martflow.operators.joins import skew_join
from martflow.operators.rows import literal_rows
from martflow.plans.shop import marts
from martflow.session import checkpoint
from martflow.sources.catalog import Source
from martflow.sources.landing import RawTable
from martflow.sources.tables import Table
from martflow.streaming.feed import StreamingTable


def stream_landing_files(
    files: DataFrame, output_dir: str, source: Source
) -> StreamingTable:
    """Ingest landing files for ``source``, using their arrival time as the load timestamp.

    The raw table tracks loaded files, so ingestion is idempotent across duplicate file listings
    and replayed batches.
    """
    raw = RawTable(files.sparkSession, output_dir, source)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        raw.load(batch_df, loaded_at=F.col("arrived_at"))

    return StreamingTable(
        files.filter(F.col("dataset") == source.dataset),
        raw.table.location,
        load_batch,
        raw.rows,
    )


def stream_latest_records(
    changes: DataFrame, location: str, rule: MergeRule
) -> StreamingTable:
    """Upsert the latest record per key according to ``rule``, ignoring stale late arrivals."""
    table = Table(
        changes.sparkSession, location, changes.schema, keys=rule.natural_keys
    )

    def merge_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_late_batch(table, batch_df, rule, batch_id)

    return StreamingTable(changes, location, merge_micro_batch, table.read)


def stream_customer_dimension(
    orders: DataFrame, customers: DataFrame, location: str
) -> StreamingTable:
    """Maintain the dimension for static ``customers``, upserting only those with new orders."""
    spark = orders.sparkSession
    order_summaries = marts.aggregate_customer_orders(orders)
    table = Table(spark, location, keys=["customer_id"])
    if not table.exists():
        empty_summaries = literal_rows(spark, [], order_summaries.schema)
        table.replace(marts.dim_customers(customers, empty_summaries))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch first: streaming state is committed only as the batch is consumed,
        # and a join may stop reading early.
        table.upsert(skew_join(customers, checkpoint(batch_df), ["customer_id"]))

    return StreamingTable(order_summaries, location, upsert_batch, table.read)


def stream_negative_total_alerts(payments: DataFrame, location: str) -> StreamingTable:
    """Maintain one alert per order whose running payment total is negative."""
    totals = (
        payments.groupBy("order_id")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("*").alias("payment_rows"),
            F.max("_batched_at").alias("last_batched_at"),
            F.min("amount").alias("lowest_amount"),
        )
        # Orders without a refund have never triggered an alert, so there is none to delete.
        .filter("lowest_amount < 0")
        .drop("lowest_amount")
    )
    table = Table(payments.sparkSession, location, totals.schema, keys=["order_id"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, delete_when=F.col("total_amount") >= 0)

    return StreamingTable(totals, location, upsert_batch, table.read)
