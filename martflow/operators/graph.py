"""Shortest and longest paths by iterative joins, for directed graphs of any depth, even with cycles.

Neither algorithm needs all-pairs paths as an intermediate result. Both use pointer jumping, with
one pointer per node, to traverse deep graphs in few iterations. Each iteration is checkpointed to
truncate lineage and limit recomputation after an executor failure.

``scope`` lists the columns that partition the input into independent graphs, such as one per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.rows import union_all
from martflow.session import checkpoint, checkpoint_counted

# Both join sides are about the same size, so broadcasting only helps while they are small.
_MAX_BROADCAST_ROWS = 100_000
_JUMPS_PER_STEP = 3
_HOPS_PER_STEP = 4
# Most searches finish within this many steps and avoid the cost of building shortcuts.
_STEPS_WITHOUT_SHORTCUTS = 4


def shortest_paths(
    edges: DataFrame, scope: Sequence[str] = (), origins: DataFrame | None = None
) -> DataFrame:
    """Return every ``target`` reachable from each ``origin``, with the minimum number of ``hops``.

    The search expands a frontier from the origins by a few edges per step. In deep graphs, each
    node also gets one shortcut edge from an ancestor to extend known paths faster; later steps
    correct any overestimated hop counts. Stored state is bounded by the edges and the result pairs.

    Args:
        edges: Edge list with the ``scope`` columns, ``origin`` and ``target``.
        origins: Restricts the search to these source nodes (``scope`` columns and ``origin``).

    Paths from a node to itself are excluded.
    """
    path_keys = [*scope, "origin", "target"]
    min_hops = F.min("hops").alias("hops")
    one_hop = edges.filter("origin != target").select(*path_keys).distinct()
    one_hop, edge_count = checkpoint_counted(one_hop.selectExpr("*", "1L AS hops"))
    initial_paths = one_hop
    if origins is not None:
        initial_paths = skew_join(one_hop, origins, [*scope, "origin"], "left_semi")
    paths = initial_paths.selectExpr("*", "true AS is_new")
    updated_count = edge_count
    shortcuts = one_hop.groupBy(*scope, "target", "hops").agg(
        F.min("origin").alias("origin")
    )
    shortcut_count = edge_count
    shortcut_hops = 1
    step = 0

    while updated_count:
        step += 1
        # ``followed`` is the hop count at which a pair's outgoing edges were expanded.
        candidates = [paths.withColumn("followed", F.col("hops"))]
        frontier = paths.filter("is_new")
        for _ in range(_HOPS_PER_STEP - 1):
            frontier = (
                _extend_paths(frontier, one_hop, edge_count, scope)
                .groupBy(*path_keys)
                .agg(min_hops)
            )
            candidates.append(frontier.withColumn("followed", F.col("hops")))
        candidates.append(_extend_paths(frontier, one_hop, edge_count, scope))
        if (
            step > _STEPS_WITHOUT_SHORTCUTS
            and shortcut_count
            and 2 * shortcut_hops <= edge_count
        ):
            shortcut_hops *= 2
            doubled = _extend_paths(shortcuts, shortcuts, shortcut_count, scope)
            shortcuts, shortcut_count = checkpoint_counted(doubled)
            candidates.append(_extend_paths(paths, shortcuts, shortcut_count, scope))
        is_new = F.expr("min(hops) IS DISTINCT FROM min(followed) AS is_new")
        best_paths = union_all(candidates).groupBy(*path_keys).agg(min_hops, is_new)
        paths, updated_count = checkpoint_counted(best_paths, "is_new")
    return paths.select(*path_keys, "hops")


def longest_paths(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the maximum ``total`` weight of any path ending at each ``node``.

    Each node points to one of its parents. The resulting chains are contracted to their totals,
    then each node switches to the parent with the highest total, until no node improves. Only one
    value is kept per node, and each ``scope`` graph leaves the loop once it has converged.

    Args:
        nodes: One row per node, with the ``scope`` columns, ``node``, a non-negative ``weight`` and
            a ``parents`` array. Parents that are missing from ``nodes`` are ignored.

    The total is null for nodes on or downstream of a cycle.
    """
    nodes, node_count = checkpoint_counted(
        nodes.select(*scope, "node", "weight", "parents")
    )
    edges = nodes.select(*scope, "node", "weight", F.explode("parents").alias("parent"))
    # Initialize each node with its own weight, which is also the final value for root nodes.
    node_weights = nodes.selectExpr(*scope, "node", "weight")
    initial_value = "struct(false AS endless, weight AS total, 1L AS steps) AS value"
    values = node_weights.selectExpr(*scope, "node", initial_value)
    converged_dfs = []
    while True:
        parent_values = _maybe_broadcast(
            values.selectExpr(*scope, "node AS parent", "value AS above"), node_count
        )
        candidates = union_all(
            [skew_join(edges, parent_values, [*scope, "parent"]), node_weights, values]
        )
        best_df = candidates.groupBy(*scope, "node").agg(
            F.max("weight").alias("weight"),
            F.max("value").alias("value"),
            F.expr("max(struct(above, parent)) AS best"),
        )
        is_improved = "struct(best.above.endless, best.above.total + weight, best.above.steps + 1) > value"
        best_df = best_df.filter("value IS NOT NULL").selectExpr(
            "*", f"NOT value.endless AND {is_improved} AS gains"
        )
        best_df, updated_count = checkpoint_counted(best_df, "gains")
        if not updated_count:
            total_expr = "if(value.endless, null, value.total) AS total"
            return union_all([*converged_dfs, best_df]).selectExpr(
                *scope, "node", total_expr
            )
        if scope:
            active_scopes = _maybe_broadcast(
                best_df.filter("gains").select(*scope).distinct(), updated_count
            )
            converged_dfs.append(
                checkpoint(skew_join(best_df, active_scopes, scope, "left_anti"))
            )
            best_df = skew_join(best_df, active_scopes, scope, "left_semi")
        values = _contract_chains(
            best_df.selectExpr(*scope, "node", "best.parent", "weight"),
            scope,
            node_count,
        )


def _contract_chains(
    nodes: DataFrame, scope: Sequence[str], node_count: int
) -> DataFrame:
    """Compute the ``value`` of each node's ``parent`` chain, for at most ``node_count`` nodes.

    Nodes that have reached their root are not checkpointed again. If a step resolves no new nodes,
    the remaining ones lead into a cycle. Path length is tracked alongside weight so that even a
    zero-weight cycle counts as an improvement and is detected.
    """
    active_df = nodes.selectExpr(
        *scope, "node", "parent", "weight AS total", "1L AS steps"
    )
    resolved_dfs, remaining = [], None
    while True:
        pointers = union_all([*resolved_dfs, active_df]).selectExpr(
            *scope, "node AS via", "struct(parent, total, steps) AS ahead"
        )
        resolved_dfs.append(active_df.filter("parent IS NULL"))
        pending_df = active_df.filter("parent IS NOT NULL")
        for _ in range(_JUMPS_PER_STEP):
            # A node that reaches its root mid-step joins to itself to avoid null join keys.
            keyed_df = pending_df.withColumn("via", F.coalesce("parent", "node"))
            pending_df = skew_join(
                keyed_df, _maybe_broadcast(pointers, node_count), [*scope, "via"]
            ).selectExpr(
                *scope,
                "node",
                "nvl2(parent, ahead.parent, null) AS parent",
                "total + nvl2(parent, ahead.total, 0) AS total",
                "steps + nvl2(parent, ahead.steps, 0) AS steps",
            )
        prev_remaining, (active_df, remaining) = remaining, checkpoint_counted(
            pending_df, "parent IS NOT NULL"
        )
        if remaining in (0, prev_remaining):
            value_expr = "struct(parent IS NOT NULL AS endless, total, steps) AS value"
            return union_all([*resolved_dfs, active_df]).selectExpr(
                *scope, "node", value_expr
            )


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, suffix_count: int, scope: Sequence[str]
) -> DataFrame:
    """Extend each path in ``prefixes`` with the paths in ``suffixes`` that start at its target."""
    joined_df = skew_join(
        prefixes.selectExpr(*scope, "origin", "target AS via", "hops AS head_hops"),
        _maybe_broadcast(
            suffixes.selectExpr(*scope, "origin AS via", "target", "hops"), suffix_count
        ),
        [*scope, "via"],
    )
    extended_df = joined_df.selectExpr(
        *scope, "origin", "target", "head_hops + hops AS hops"
    )
    return extended_df.filter("origin != target")


def _maybe_broadcast(df: DataFrame, row_count: int) -> DataFrame:
    return broadcast_if_small(df, row_count, _MAX_BROADCAST_ROWS)
