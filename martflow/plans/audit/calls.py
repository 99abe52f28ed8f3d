"""Calls of the four logging hooks: run_start, model_start, model_end and run_end.

A call can be delivered twice with the same ``call_id``, or be fired again with a new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.payloads import build_struct
from martflow.operators.rows import latest_per_key

CALL_ORDER = ("called_at", "call_id")

# Node kinds that are used as the dependency type unchanged. A model is logged as a "ref".
_NAMED_KINDS = ("source", "seed", "snapshot", "test", "analysis", "exposure")


def filter_hook_calls(calls: DataFrame, hook: str, *required: str) -> DataFrame:
    """Return the calls of ``hook`` whose ``required`` columns are not null."""
    not_null_clauses = "".join(f" AND {column} IS NOT NULL" for column in required)
    return calls.filter(f"hook = '{hook}'{not_null_clauses}")


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same ``call_id``."""
    return calls.dropDuplicates(["call_id"])


def latest_calls(
    calls: DataFrame, hook: str, keys: Sequence[str], *required: str
) -> DataFrame:
    """Return the latest ``hook`` call per key, among calls with non-null keys and ``required``."""
    return latest_per_key(
        filter_hook_calls(calls, hook, *keys, *required), keys, CALL_ORDER
    )


def finished_builds(calls: DataFrame, model_column: str) -> DataFrame:
    """Join the latest start per run and model to its latest end's ``ended_at`` and ``model_rows``."""
    keys = ["run_id", model_column]
    starts = latest_calls(calls, "model_start", keys).drop("model_rows")
    ends = latest_calls(calls, "model_end", keys)
    return starts.join(
        ends.selectExpr(*keys, "called_at AS ended_at", "model_rows"), keys
    )


def source_entries(depends_on: str) -> Column:
    """Parse parent node IDs into map entries from ``source_<position>`` to type, name and node ID.

    Node IDs are ``<kind>.<project>.<name>`` or ``source.<project>.<system>.<table>``. A null parent
    produces no entry but still counts in the numbering.
    """

    def build_entry(node_id: Column, index: Column) -> Column:
        parts = F.split(node_id, r"\.")
        kind, name, table = (F.get(parts, position) for position in (0, 2, 3))
        source_type = (
            F.when(kind == "model", "ref")
            .when(kind.isin(*_NAMED_KINDS), kind)
            .otherwise(F.concat(F.lit("unknown_"), kind))
        )
        source_name = F.when(
            kind == "source", F.concat(name, F.lit("."), table)
        ).otherwise(name)
        return build_struct(
            key=F.concat(F.lit("source_"), index + 1),
            value=build_struct(type=source_type, name=source_name, node_id=node_id),
        )

    entries = F.transform(F.coalesce(depends_on, F.array()), build_entry)
    return F.filter(entries, lambda entry: entry["value"]["node_id"].isNotNull())


def model_dependencies(calls: DataFrame) -> DataFrame:
    """Return one row per model start and declared upstream dependency."""
    call_columns = ("call_id", "run_id", "model_name")
    starts = deduplicate_calls(filter_hook_calls(calls, "model_start", "depends_on"))
    return starts.select(
        *call_columns, F.inline(source_entries("depends_on"))
    ).selectExpr(
        *call_columns,
        "key AS source_key",
        "value.type AS source_type",
        "value.name AS source_name",
        "value.node_id AS source_node_id",
    )
