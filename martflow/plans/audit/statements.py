"""Reconcile the statement history reported by the session and account views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.rows import first_per_key, latest_per_key
from martflow.sources.catalog import ROW_COUNT_COLUMNS

_SESSION_COUNTERS = ("rows_produced", "rows_inserted")


def resolve_metrics(history: DataFrame) -> DataFrame:
    """Return one set of row counters per statement, defaulting unreported counters to 0.

    The session view takes precedence because it updates immediately, while the account view lags.
    Within a view, the row with the latest start time is used. Counters are never mixed across rows.
    """
    candidates = history.filter("origin IN ('session', 'account')")
    resolved = latest_per_key(
        candidates, ["query_id"], [F.expr("origin = 'session'"), "start_time"]
    )
    counters = (
        (
            f"coalesce({name}, 0) AS {name}"
            if name in _SESSION_COUNTERS
            else f"if(origin = 'session', 0, coalesce({name}, 0)) AS {name}"
        )
        for name in ROW_COUNT_COLUMNS
    )
    return resolved.selectExpr("query_id", "origin", "start_time", *counters)


def latest_attempts(history: DataFrame) -> DataFrame:
    """Return the latest row per statement by start time, breaking ties by ascending origin."""
    return first_per_key(history, ["query_id"], [F.desc("start_time"), "origin"])
