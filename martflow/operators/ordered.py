"""Order-dependent operators (row numbers, running totals, previous values) for groups of any size.

A window function processes an entire group in one task. These operators first detect groups larger
than the session setting ``spark.martflow.maxGroupRows``. Regular groups use a standard window. Hot
groups are range-partitioned by sort order; each range is processed independently, then adjusted
using a small summary of the preceding ranges. Both strategies produce the same rows.

Regular groups are distributed across enough tasks to respect ``spark.martflow.maxTaskRows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martflow.operators.joins import broadcast_if_small, skew_join, split_hot_groups
from martflow.operators.rows import sort_into_range_partitions
from martflow.operators.skew import (
    GroupSizes,
    estimate_group_sizes,
    max_group_rows,
    max_task_rows,
    task_count,
)
from martflow.session import checkpoint

Order = Sequence[Column | str]


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], sizes: GroupSizes
) -> list[DataFrame]:
    """Return a DataFrame of regular groups, followed by one of hot groups if there are any.

    If the input is too large for one task, regular rows are repartitioned by ``keys`` into bounded
    partitions. Subsequent aggregations and windows over these keys reuse that partitioning.
    """
    spark = df.sparkSession
    regular_df, *hot_dfs = (
        [df] if sizes.hot is None else split_hot_groups(df, keys, sizes.hot)
    )
    if sizes.rows > max_task_rows(spark):
        regular_df = regular_df.repartition(task_count(spark, sizes.rows), *keys)
    return [regular_df, *hot_dfs]


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    sized_by: DataFrame | GroupSizes | None = None,
) -> DataFrame:
    """Add running totals and previous non-null values within each group, sorted by ``order_by``.

    Args:
        totals: Maps output columns to non-null numbers, summed up to and including the current row.
        previous: Maps output columns to values; each row gets the last non-null value before it.
        sized_by: A cheaper DataFrame with the same keys and similar group sizes, such as the source
            table of ``df``. It is sampled instead of ``df`` to detect hot groups. Pass precomputed
            ``GroupSizes`` to share one sample across steps.
    """
    totals = dict(totals or {})
    previous = dict(previous or {})
    if not isinstance(sized_by, GroupSizes):
        sized_by = estimate_group_sizes(df if sized_by is None else sized_by, keys)
    df = df.withColumns({**totals, **previous})
    scan = _PrefixScan(list(totals), list(previous))
    regular_df, *hot_dfs = split_by_group_size(df, keys, sized_by)
    windowed_df = scan.by_window(regular_df, keys, order_by)
    if (hot := sized_by.hot) is None:
        return windowed_df
    num_ranges = _range_count(df.sparkSession, hot.rows)
    return windowed_df.unionByName(
        scan.by_ranges(hot_dfs[0], keys, order_by, hot.groups, num_ranges)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with a 1-based row number within each group, sorted by ``order_by``."""
    return with_running_values(
        df, keys, order_by, totals={output_col: F.lit(1)}, sized_by=sized_by
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col`` with a 1-based global row number, using a parallel sort on ``order_by``.

    Only one summary row per range partition is collected, to compute each partition's offset.
    """
    ranges_df = _materialize_ranges(df.orderBy(*order_by))
    range_stats = (
        ranges_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets, next_number = {}, 1
    for range_id, size, first_position in sorted(range_stats):
        offsets[range_id] = next_number - first_position
        next_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = F.expr(f"_place + array({offsets_sql})[_range]")
    return ranges_df.withColumn(output_col, row_number).drop("_range", "_place")


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    lists: Mapping[str, Column],
    totals: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each group to one row, collecting ``lists`` by ``order_by`` and summing ``totals``.

    Nulls are omitted from the arrays. Hot groups are sorted and collected in chunks across multiple
    tasks; the final aggregation only concatenates the chunks into a single row.
    """
    numbered_df = with_group_row_number(
        df.withColumns(dict(lists)), keys, order_by, "_number", sized_by
    )
    chunk_id = F.expr(f"_number div {max_group_rows(df.sparkSession)}").alias("_piece")
    chunks = numbered_df.groupBy(*keys, chunk_id).agg(
        *(_collect_sorted(name, "_number").alias(name) for name in lists),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    return chunks.groupBy(*keys).agg(
        *(F.flatten(_collect_sorted(name, "_piece")).alias(name) for name in lists),
        *(F.sum(name).alias(name) for name in totals),
    )


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``values`` of its key's latest state at or before the fact's ``time``.

    Both inputs must have ``keys`` and ``time``. Ties on time are broken by the greatest ``values``.
    Facts with a null key, null time or no matching state get nulls. The inputs are unioned into one
    sequence per key, which avoids pairing a fact with more than one state.
    """
    state = F.struct(*values).alias("_state")
    valid_states = states.dropna(subset=[*keys, time]).select(*keys, time, state)
    merged_df = with_running_values(
        facts.unionByName(valid_states, allowMissingColumns=True),
        keys,
        [F.asc_nulls_first(time), F.asc_nulls_last("_state")],
        previous={"_match": F.col("_state")},
    )
    return merged_df.filter("_state IS NULL").select(*facts.columns, "_match.*")


@dataclass(frozen=True)
class _PrefixScan:
    """Replaces ``totals`` columns with running sums and ``previous`` with prior non-null values."""

    totals: Sequence[str]
    previous: Sequence[str]

    def by_window(
        self, df: DataFrame, keys: Sequence[str], order_by: Order
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(self._over(window, sum_up_to=Window.currentRow))

    def by_ranges(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Order,
        num_groups: int,
        num_ranges: int,
    ) -> DataFrame:
        ranges_df = _materialize_ranges(
            sort_into_range_partitions(df, [*keys, *order_by], num_ranges)
        )
        range_key = [*keys, "_range"]
        partial_df = self.by_window(
            ranges_df.repartitionById(num_ranges, "_range"), range_key, ["_place"]
        )
        # Ranges are contiguous, so this has fewer than num_groups + num_ranges rows.
        carry_df = broadcast_if_small(
            self._carried_into(ranges_df, keys), num_groups + num_ranges
        )
        adjusted_cols = {
            **{
                name: F.expr(f"{name} + coalesce(_carried.{name}, 0)")
                for name in self.totals
            },
            **{name: F.coalesce(name, f"_carried.{name}") for name in self.previous},
        }
        joined_df = skew_join(partial_df, carry_df, range_key, match_nulls=True)
        return joined_df.withColumns(adjusted_cols).select(*df.columns)

    def _carried_into(self, ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the sums and last non-null values of preceding ranges, per group and range."""
        last_values = (
            f"max_by({n}, nvl2({n}, _place, null)) AS {n}" for n in self.previous
        )
        summaries = ranges_df.groupBy(*keys, "_range").agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *map(F.expr, last_values),
        )
        prefix_cols = self._over(
            Window.partitionBy(*keys).orderBy("_range"), sum_up_to=-1
        )
        carry_struct = F.struct(*self.totals, *self.previous).alias("_carried")
        return summaries.withColumns(prefix_cols).select(*keys, "_range", carry_struct)

    def _over(self, window: WindowSpec, sum_up_to: int) -> dict[str, Column]:
        sum_window = window.rowsBetween(Window.unboundedPreceding, sum_up_to)
        prev_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: F.sum(name).over(sum_window) for name in self.totals},
            **{
                name: F.last(name, ignorenulls=True).over(prev_window)
                for name in self.previous
            },
        }


def _range_count(spark: SparkSession, row_count: int) -> int:
    """Choose the number of ranges by row count, since duplicates compress too well to use bytes."""
    return max(
        spark.sparkContext.defaultParallelism, row_count // max_group_rows(spark)
    )


def _materialize_ranges(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint each row's range and position, as sampled range bounds change on recomputation."""
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _collect_sorted(column: str, order_col: str) -> Column:
    """Collect non-null values of ``column``, of any type, into an array sorted by ``order_col``."""
    entries = f"collect_list(nvl2({column}, struct({order_col} AS place, {column} AS value), null))"
    return F.expr(
        f"array_sort({entries}, (a, b) -> int(sign(a.place - b.place))).value"
    )
