"""Detect dependency changes, row count drift and undeclared table references in model builds."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import skew_join
from martflow.operators.ordered import with_running_values
from martflow.plans.audit.calls import CALL_ORDER, filter_hook_calls, latest_calls

_WORD_CHAR = r"[\p{L}\p{Nd}_]"
_TABLE_REFERENCE_PATTERN = (
    r"(?i)(?=[fj])(?:from|join)"
    # Match the keyword as a whole word. A preceding letter may span two UTF-16 code units.
    rf"(?<!{_WORD_CHAR}{{1,2}}....)\s++"
    # Capture the name in a lookahead so its last part can still match as the next keyword.
    rf"(?=({_WORD_CHAR}++\.{_WORD_CHAR}++\.{_WORD_CHAR}++))"
)


def detect_parent_changes(calls: DataFrame) -> DataFrame:
    """Return the parents added or removed between consecutive starts of each model.

    No deduplication is needed: duplicate calls sort next to each other and produce no changes.
    """
    starts = filter_hook_calls(calls, "model_start", "node_id", "depends_on").select(
        "call_id", "run_id", "node_id", "called_at", "depends_on"
    )
    lag_columns = {"before": F.col("depends_on")}
    with_previous = with_running_values(
        starts, ["node_id"], CALL_ORDER, previous=lag_columns
    )
    diff_expr = """stack(2,
        'added', array_except(depends_on, before),
        'removed', array_except(before, depends_on)) AS (change_type, parents)"""
    return (
        with_previous.selectExpr("*", diff_expr)
        .selectExpr(
            "call_id",
            "explode(parents) AS parent_id",
            "run_id",
            "node_id",
            "called_at",
            "change_type",
        )
        .filter("parent_id IS NOT NULL")
    )


def row_count_drift(calls: DataFrame, factor: int = 2) -> DataFrame:
    """Return builds whose row count grew or shrank by more than ``factor``.

    Each build is compared with the model's previous build in the same database.
    """
    builds = latest_calls(
        calls, "model_end", ["run_id", "node_id"], "model_rows"
    ).select(
        "run_id", "node_id", "target_database", "called_at", "model_rows", "call_id"
    )
    with_previous = with_running_values(
        builds,
        ["node_id", "target_database"],
        CALL_ORDER,
        previous={
            "previous_run_id": F.col("run_id"),
            "previous_rows": F.col("model_rows"),
        },
        sized_by=filter_hook_calls(calls, "model_end", "node_id"),
    )
    row_count, prev_count = (
        F.col(name).cast("decimal(19,0)") for name in ("model_rows", "previous_rows")
    )
    drift = F.when(row_count > prev_count * factor, "grew").when(
        row_count * factor < prev_count, "shrank"
    )
    return (
        with_previous.withColumn("drift", drift)
        .filter("drift IS NOT NULL")
        .drop("call_id")
    )


def find_undeclared_tables(calls: DataFrame, query_history: DataFrame) -> DataFrame:
    """Find undeclared three-part table names after FROM or JOIN in each model's queries.

    A table counts as declared if the last part of its name matches that of a parent in the same
    build. Matching is text-based and ignores ASCII case. Only the extracted names are shuffled,
    never the query text.
    """
    build_keys = ["run_id", "node_id"]
    table_name = F.explode(
        F.regexp_extract_all("query_text", F.lit(_TABLE_REFERENCE_PATTERN))
    ).alias("table_name")
    table_refs = (
        query_history.select("query_id", table_name)
        .withColumn("table_name", _ascii_lower(F.col("table_name")))
        .distinct()
    )
    queries = filter_hook_calls(calls, "model_end", "node_id", "query_id").select(
        *build_keys, "query_id"
    )
    starts = filter_hook_calls(calls, "model_start", "node_id", "depends_on")
    queries = skew_join(
        queries, starts.select(*build_keys).distinct(), build_keys, "left_semi"
    )
    declared_parents = (
        starts.select(*build_keys, F.explode("depends_on").alias("parent_id"))
        .select(
            *build_keys,
            _ascii_lower(F.substring_index("parent_id", ".", -1)).alias("name"),
        )
        .distinct()
    )
    build_refs = skew_join(queries.distinct(), table_refs, ["query_id"]).withColumn(
        "name", F.substring_index("table_name", ".", -1)
    )
    return (
        skew_join(build_refs, declared_parents, [*build_keys, "name"], "left_anti")
        .groupBy("node_id", "table_name")
        .agg(F.count_distinct("run_id").alias("run_count"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
