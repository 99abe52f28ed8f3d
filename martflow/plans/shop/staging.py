"""Staging models that rename raw columns to business names and preserve every row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.functions.money import cents_to_dollars

# Statuses in the order lifecycle.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

# Select expressions for each staging model, keyed by source dataset.
SELECT_LISTS = {
    "customers": ("id AS customer_id", "first_name", "last_name"),
    "orders": (
        "id AS order_id",
        "user_id AS customer_id",
        "order_date",
        "status AS order_status",
        "_etl_loaded_at",
    ),
    "payments": (
        "id AS payment_id",
        "orderid AS order_id",
        "paymentmethod AS payment_method",
        "status AS payment_status",
        "amount",
        f"{cents_to_dollars('amount')} AS amount_dollars",
        "created AS created_at",
        "_batched_at",
    ),
}


def customers(raw: DataFrame) -> DataFrame:
    """Stage raw customers, with one output row per input row."""
    return raw.selectExpr(*SELECT_LISTS["customers"])


def orders(raw: DataFrame) -> DataFrame:
    """Stage raw orders, with one row per loaded version. Orders are reloaded on every change."""
    return raw.selectExpr(*SELECT_LISTS["orders"])


def payments(raw: DataFrame) -> DataFrame:
    """Stage raw payments, with one row per loaded version and amounts in cents and dollars."""
    return raw.selectExpr(*SELECT_LISTS["payments"])
