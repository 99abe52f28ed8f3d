"""Data skew detection and shuffle partition sizing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import checkpoint

MAX_GROUP_ROWS = "spark.martflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
MAX_TASK_ROWS = "spark.martflow.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_500_000

_SAMPLED_ROWS_PER_HOT_GROUP = 200


class HotGroups(NamedTuple):
    """The checkpointed hot ``keys``, the number of ``groups`` and their estimated total ``rows``."""

    keys: DataFrame
    groups: int
    rows: int


class GroupSizes(NamedTuple):
    """The estimated total ``rows`` across all groups, and the ``hot`` groups if there are any."""

    rows: int
    hot: HotGroups | None


def max_group_rows(spark: SparkSession) -> int:
    """Return the configured row count above which a group is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows that one task should sort or group."""
    return int(spark.conf.get(MAX_TASK_ROWS, str(DEFAULT_MAX_TASK_ROWS)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count for ``row_count`` rows, at least the session default.

    Spark sizes tasks by compressed bytes, but narrow rows take ten times that space in a sort.
    """
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(default_partitions, math.ceil(row_count / max_task_rows(spark)))


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Estimate the total row count and detect hot groups from a sample of ``df``.

    The estimate is only used to choose between equivalent plans, so it never affects results.
    """
    threshold = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    sizes = sample.groupBy(*keys).agg(F.count("*").alias("_size"))
    is_hot = f"_size > {threshold * fraction}"
    sampled_rows, hot_group_count, sampled_hot_rows = sizes.selectExpr(
        "coalesce(sum(_size), 0)",
        f"count_if({is_hot})",
        f"sum(_size) FILTER (WHERE {is_hot})",
    ).first()
    hot_groups = None
    if hot_group_count:
        hot_keys = checkpoint(sizes.filter(is_hot).drop("_size"))
        hot_groups = HotGroups(
            hot_keys, hot_group_count, int(sampled_hot_rows / fraction)
        )
    return GroupSizes(int(sampled_rows / fraction), hot_groups)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Return the hot groups detected in a sample of ``df``, or ``None`` if there are none."""
    return estimate_group_sizes(df, keys).hot
