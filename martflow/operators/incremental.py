"""Incremental table loads from batches of changes: append, merge and change counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.times import time_sql
from martflow.operators.joins import skew_join
from martflow.operators.rows import aggregate_to_literal, latest_per_key, union_all
from martflow.operators.skew import max_group_rows, task_count
from martflow.session import checkpoint
from martflow.sources.tables import Table

# Aggregates comparing each key's ``old`` and ``new`` content, where null means the key is absent.
_CHANGE_COUNT_EXPRS = (
    "count_if(old IS NULL AND new IS NOT NULL) AS rows_inserted",
    "count_if(old != new) AS rows_updated",
    "count_if(old IS NOT NULL AND new IS NULL) AS rows_deleted",
)

# Changes are counted in this many hash buckets to detect hot keys without shuffling by key.
_KEY_BUCKETS = 1024


@dataclass(frozen=True)
class Batch:
    """Rows loaded in the half-open interval ``[start, end)``; ``None`` means unbounded."""

    number: int
    start: datetime | None
    end: datetime | None

    def with_earlier(self) -> Batch:
        """Return this batch extended to include everything loaded before it."""
        return Batch(self.number, None, self.end)

    def holds(self, load_time_col: str) -> str:
        """Return a SQL predicate on ``load_time_col`` for this batch that supports pushdown."""
        bounds = ((">=", self.start), ("<", self.end))
        predicates = [
            f"{load_time_col} {op} {time_sql(bound)}" for op, bound in bounds if bound
        ]
        return " AND ".join(predicates) or "true"


def batches_from_cutoffs(cutoffs: Sequence[datetime]) -> list[Batch]:
    """Split all time into batches numbered from 1; a row at a cutoff goes to the later batch."""
    bounds = pairwise([None, *sorted(cutoffs), None])
    return [
        Batch(number, start, end) for number, (start, end) in enumerate(bounds, start=1)
    ]


def batch_number(batches: Sequence[Batch], load_time_col: str) -> Column:
    """Return the number of the batch each row belongs to."""
    cases = " ".join(
        f"WHEN {batch.holds(load_time_col)} THEN {batch.number}L" for batch in batches
    )
    return F.expr(f"CASE {cases} END")


def filter_after_cursor(table: Table, df: DataFrame, cursor: str) -> DataFrame:
    """Keep rows above the table's maximum ``cursor``, or all if the table is missing or empty."""
    max_cursor = (
        aggregate_to_literal(table.read_unmerged(), F.max(cursor))
        if table.exists()
        else None
    )
    return df if max_cursor is None else df.filter(F.col(cursor) > max_cursor)


def append_new_rows(
    table: Table, df: DataFrame, cursor: str, full_refresh: bool = False
) -> None:
    """Append rows newer than the stored ``cursor``, or rebuild the table on a full refresh."""
    if full_refresh:
        table.replace(df)
    else:
        table.append(filter_after_cursor(table, df, cursor))


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging changes into a table.

    Attributes:
        natural_keys: Columns that identify a row. Changes with a null key are ignored.
        sort_keys: Columns that order a key's changes; the highest values mark the latest.
        delete_when: SQL predicate; a row is deleted if its latest change matches.
        untracked: Columns excluded from update detection, such as a load timestamp.
    """

    natural_keys: Sequence[str]
    sort_keys: Sequence[str]
    delete_when: str | None = None
    untracked: Sequence[str] = ()

    def winners(self, changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the latest change for each combination of natural key and ``per`` columns."""
        valid_df = changes.dropna(subset=list(self.natural_keys))
        return latest_per_key(valid_df, [*self.natural_keys, *per], self.sort_keys)

    def deletes(self) -> Column:
        """Return a non-null boolean column that flags deletes."""
        return F.expr(f"({self.delete_when or 'false'}) IS TRUE")

    def content(self, df: DataFrame) -> Column:
        """Return a struct of the tracked columns of ``df``, used to detect updates."""
        return F.struct(*(name for name in df.columns if name not in self.untracked))


def merge_new_rows(
    table: Table,
    df: DataFrame,
    cursor: str,
    rule: MergeRule,
    full_refresh: bool = False,
) -> None:
    """Merge changes newer than the stored ``cursor``, or rebuild the table on a full refresh."""
    if full_refresh:
        table.replace(rule.winners(df).filter(~rule.deletes()))
    else:
        changes = filter_after_cursor(table, df, cursor)
        table.upsert(rule.winners(changes), delete_when=rule.deletes())


def merge_batch(
    table: Table, changes: DataFrame, rule: MergeRule, batch_no: int
) -> None:
    """Merge the next batch unless already applied; its changes must be newer than all stored rows.

    Existing rows are not read, so the cost depends only on the batch size.
    """
    if not table.holds_batch(batch_no):
        table.upsert(rule.winners(changes), batch_no, delete_when=rule.deletes())


def merge_late_batch(
    table: Table, changes: DataFrame, rule: MergeRule, batch_no: int
) -> None:
    """Merge a batch that may hold late-arriving data, applying only changes newer than stored rows.

    Only stored rows at least as new as the batch's oldest change can supersede a change. This
    filter on the first sort key is pushed down, so the lookback is bounded by the batch's lateness.
    """
    if rule.delete_when:
        raise ValueError(
            "Deletes need batches in order: a late change would revive a deleted row"
        )
    if table.holds_batch(batch_no):
        return
    latest_df = rule.winners(changes)
    if table.exists():
        time_col = rule.sort_keys[0]
        version = F.struct(*rule.sort_keys)
        min_time = aggregate_to_literal(
            changes, F.expr(f"if(count({time_col}) = count(*), min({time_col}), null)")
        )
        existing_df = table.read_unmerged()
        if min_time is not None:
            existing_df = existing_df.filter(F.col(time_col) >= min_time)
        stored_versions = existing_df.select(
            *rule.natural_keys, version.alias("_stored")
        )
        is_stale = version <= F.col("_stored")
        latest_df = skew_join(
            latest_df,
            stored_versions,
            rule.natural_keys,
            "left_anti",
            condition=is_stale,
        )
    table.upsert(latest_df, batch_no)


def count_changes(before: DataFrame, after: DataFrame, rule: MergeRule) -> DataFrame:
    """Compare two table snapshots and return one row with their row counts and change counts."""
    keys = list(rule.natural_keys)
    old_df = before.select(*keys, rule.content(after).alias("old"))
    new_df = after.select(*keys, rule.content(after).alias("new"))
    return old_df.join(new_df, keys, "full").selectExpr(
        "count(old) AS rows_before", *_CHANGE_COUNT_EXPRS, "count(new) AS rows_after"
    )


def count_changes_by_batch(
    changes: DataFrame, rule: MergeRule, batches: Sequence[Batch], load_time_col: str
) -> DataFrame:
    """Return one row of change counts per batch, as if merged in order into an empty table.

    All batches are counted in one pass, without materializing intermediate snapshots. Changes are
    deduplicated per key and batch, then compared with the key's previous change. Both steps share
    one shuffle by key.
    """
    batch_no = batch_number(batches, load_time_col)
    batched_df = changes.filter(batch_no.isNotNull())
    groups = batched_df.groupBy(
        batch_no.alias("batch_no"), _key_bucket(rule).alias("bucket")
    )
    bucket_counts = checkpoint(groups.agg(F.count("*").alias("changes")))

    partitioned_df = _partition_by_key(
        batched_df, rule, batch_no, bucket_counts
    ).withColumn("batch_no", batch_no)
    key_window = Window.partitionBy(*rule.natural_keys).orderBy("batch_no")
    change_counts = (
        rule.winners(partitioned_df, per=["batch_no"])
        .withColumn("new", F.when(~rule.deletes(), rule.content(changes)))
        .withColumn("old", F.lag("new").over(key_window))
        .groupBy("batch_no")
        .agg(*map(F.expr, _CHANGE_COUNT_EXPRS))
    )

    def build_summary_sql(number: int) -> str:
        def build_sum_sql(expr: str, op: str) -> str:
            return f"coalesce(sum({expr}) FILTER (WHERE batch_no {op} {number}), 0)"

        return f"""struct(
            {number}L AS batch_no,
            {build_sum_sql("changes", "=")} AS source_rows,
            {build_sum_sql("rows_inserted - rows_deleted", "<")} AS rows_before,
            {build_sum_sql("rows_inserted", "=")} AS rows_inserted,
            {build_sum_sql("rows_updated", "=")} AS rows_updated,
            {build_sum_sql("rows_deleted", "=")} AS rows_deleted,
            {build_sum_sql("rows_inserted - rows_deleted", "<=")} AS rows_after)"""

    summaries = ", ".join(build_summary_sql(batch.number) for batch in batches)
    totals = union_all([change_counts, bucket_counts]).selectExpr(
        f"array({summaries}) AS batches"
    )
    return totals.select(F.inline("batches"))


def _key_bucket(rule: MergeRule) -> Column:
    return F.pmod(F.xxhash64(*rule.natural_keys), F.lit(_KEY_BUCKETS))


def _partition_by_key(
    changes: DataFrame, rule: MergeRule, batch_no: Column, bucket_counts: DataFrame
) -> DataFrame:
    """Repartition changes by natural key, deriving the partition count from ``bucket_counts``.

    A bucket far above the median size contains a hot key that would overload its task. Its changes
    are deduplicated first, so each map task emits only the latest change per key and batch.
    """
    spark = changes.sparkSession
    row_counts = dict(bucket_counts.groupBy("bucket").sum("changes").collect())
    median_size = median(row_counts.get(bucket, 0) for bucket in range(_KEY_BUCKETS))
    # Allow for random variation, which is a few times the square root of the bucket size.
    skew_threshold = median_size + 4 * median_size**0.5 + max_group_rows(spark)
    if hot_buckets := [
        bucket for bucket, size in row_counts.items() if size > skew_threshold
    ]:
        is_hot = _key_bucket(rule).isin(hot_buckets)
        latest_df = rule.winners(
            changes.filter(is_hot).withColumn("_batch", batch_no), per=["_batch"]
        )
        changes = changes.filter(~is_hot).unionByName(latest_df.drop("_batch"))
    # Tasks sort full change records, including superseded ones, so halve the usual rows per task.
    return changes.repartition(
        task_count(spark, 2 * sum(row_counts.values())), *rule.natural_keys
    )
