"""Incremental maintenance of the order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans.shop.marts import ORDER_COLUMNS, ORDER_DEDUP_RULE
from martflow.session import checkpoint
from martflow.sources.tables import Table

_SCHEMA = """order_id bigint, customer_id bigint, order_date date, order_status string,
    _etl_loaded_at timestamp_ntz, amount bigint, last_batch_no bigint"""


class OrderFacts:
    """A fact table loaded from staged orders and payments that have a ``batch_no`` column.

    A payment can arrive before its order. Its amount is then stored in a placeholder row with null
    order attributes, hidden from readers, so earlier payments never have to be read again.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location, _SCHEMA, keys=["order_id"])

    def read(self) -> DataFrame:
        """Return one row per order, with the number of the last batch that updated it."""
        facts = self.table.read().filter("_etl_loaded_at IS NOT NULL")
        return facts.select(*ORDER_COLUMNS, "amount", "last_batch_no")

    def rebuild(self, orders: DataFrame, payments: DataFrame, batch_no: int) -> None:
        """Overwrite the table with facts built from all rows up to and including ``batch_no``."""
        self.table.replace(_aggregate_order_facts(orders, payments), batch_no)

    def add_batch(self, orders: DataFrame, payments: DataFrame, batch_no: int) -> None:
        """Upsert the orders affected by the next batch.

        The amounts and the batch number are committed in one write, so that replaying or retrying
        a batch cannot double-count a payment.
        """
        if self.table.holds_batch(batch_no):
            return
        changes = _aggregate_order_facts(orders, payments)
        if self.table.exists():
            latest_version_exprs = (
                f"if(new._etl_loaded_at IS NULL, old.{name}, new.{name}) AS {name}"
                for name in ORDER_DEDUP_RULE.sort_keys
            )
            # The lookup reads its keys several times; checkpoint to avoid rescanning both sources.
            changes = checkpoint(changes)
            existing_facts = self.table.read_for(
                changes.select("order_id"), unique=True
            )
            changes = (
                changes.alias("new")
                .join(existing_facts.alias("old"), "order_id", "left")
                .selectExpr(
                    "order_id",
                    *latest_version_exprs,
                    "new.amount + coalesce(old.amount, 0) AS amount",
                    "new.last_batch_no",
                )
            )
        self.table.upsert(changes, batch_no)


def _aggregate_order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    payment_totals = (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("amount"), F.max("batch_no").alias("paid_in"))
    )
    return (
        ORDER_DEDUP_RULE.winners(orders)
        .join(payment_totals, "order_id", "full")
        .selectExpr(
            "order_id",
            *ORDER_DEDUP_RULE.sort_keys,
            "coalesce(amount, 0) AS amount",
            "greatest(batch_no, paid_in) AS last_batch_no",
        )
    )
