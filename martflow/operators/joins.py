"""Equi-joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only if both inputs come directly from the join's own shuffle
and nothing downstream relies on the join's partitioning. Common query patterns violate this: an
input that was just aggregated on the join key, or a ``groupBy`` or window on that key after the
join. The hot key then silently ends up in a single task.

A side is broadcast only if Spark finds it below the session's broadcast threshold, or based on an
explicit row count. Otherwise a shuffle join is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.skew import (
    HotGroups,
    estimate_group_sizes,
    find_hot_groups,
    task_count,
)

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its ``row_count`` is at most ``max_rows``.

    AQE also detects small join sides, but only after it has started shuffling the large one.
    """
    return F.broadcast(df) if row_count <= max_rows else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` present in both inputs, keeping the left side's key columns.

    The join compares ``greatest(key, key)``. This equals the key, but Spark treats it as a
    different partitioning, so the join gets its own shuffle that AQE can split. Inner joins handle
    skew on either side; left, semi and anti joins handle skew in ``left``.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    template = "greatest({0}, {0}) <=> greatest({1}, {1})"
    if not match_nulls:
        template = "greatest({0}, {0}) = greatest({1}, {1}) AND {0} IS NOT NULL AND {1} IS NOT NULL"
    on = F.expr(
        " AND ".join(
            template.format(f"`{a}`", f"`{b}`") for a, b in key_aliases.items()
        )
    )
    if condition is not None:
        on &= condition
    return left.join(right.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot: HotGroups
) -> list[DataFrame]:
    """Split ``df`` into rows outside the ``hot`` groups and rows inside them, in that order."""
    hot_keys = broadcast_if_small(hot.keys, hot.groups)
    return [
        skew_join(df, hot_keys, keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    ]


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows with no matching ``keys`` in ``right``, keeping task sizes bounded.

    Spark splits skewed partitions by compressed size, which can leave millions of narrow rows in
    one sort. Hot keys are therefore joined separately, and the rest are partitioned by row count.
    """
    right_keys = right.select(*keys)
    right_count = right.count()
    if right_count <= MAX_BROADCAST_ROWS:
        return skew_join(left, F.broadcast(right_keys.distinct()), keys, "left_anti")
    # Duplicates are harmless, so deduplicate only hot keys. distinct() would size tasks by bytes.
    if (right_hot := find_hot_groups(right_keys, keys)) is not None:
        right_keys = split_hot_groups(right_keys, keys, right_hot)[0].union(
            right_hot.keys
        )
    left_count, left_hot = estimate_group_sizes(left, keys)
    # The left side adopts this partitioning; its own repartition would move after the anti join.
    join_keys = (F.greatest(key, key) for key in keys)
    partitioned_keys = right_keys.repartition(
        task_count(left.sparkSession, left_count + right_count), *join_keys
    ).hint("merge")
    if left_hot is None:
        return skew_join(left, partitioned_keys, keys, "left_anti")
    regular_df, hot_df = split_hot_groups(left, keys, left_hot)
    matched_hot_keys = broadcast_if_small(
        split_hot_groups(right_keys, keys, left_hot)[1].distinct(), left_hot.groups
    )
    return skew_join(regular_df, partitioned_keys, keys, "left_anti").union(
        skew_join(hot_df, matched_hot_keys, keys, "left_anti")
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a left join that handles key skew on the *right* side.

    AQE cannot split the right side of a left join. If it has a hot key, matched rows come from an
    inner join and unmatched left rows from an anti join against the distinct right keys.
    Pass ``sized_by`` to detect hot keys on a DataFrame that is cheaper to compute than ``right``.
    """
    if find_hot_groups(right if sized_by is None else sized_by, keys) is None:
        return skew_join(left, right, keys, "left")
    unmatched_df = skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
    return skew_join(left, right, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
