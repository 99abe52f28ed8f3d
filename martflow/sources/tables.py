"""Parquet tables with atomic replace, append and upsert operations.

Plain Parquet has no transactions and cannot overwrite its own input. Each write therefore goes to a
new subdirectory, ``commit=<number>-<mode>-<batch>``, which becomes visible once Spark writes its
``_SUCCESS`` marker. Readers use the latest ``replace`` and all subsequent commits. Files are never
deleted or rewritten in place. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.rows import (
    build_key_filter,
    literal_rows,
    sort_into_range_partitions,
)
from martflow.operators.updates import add_missing_columns
from martflow.session import resolve_output_dir
from martflow.sources.files import glob, get_total_bytes
from martflow.sources.names import publish_external_table

# Compaction rewrites the whole table, so defer it until changes reach this fraction of its size.
COMPACTION_RATIO = 0.25
UPSERTS_PER_SIZE_CHECK = 16

# Keep pages small: a lookup reads at least one page from each file that may contain the key.
_KEYED_PAGE_ROWS = 4_000

# Catalogs limit the length of a table's location string.
_MAX_PUBLISHED_COMMITS = 100

_COMMIT_PATH = re.compile(
    r"commit=(\d+)-(replace|append|upsert)-(none|-?\d+)(/_SUCCESS)?$"
)
_COMMIT_NUMBER_WIDTH = 9
_DELETED = "_deleted"


class _Commit(NamedTuple):
    number: int
    mode: str
    batch: int | None


class Table:
    """A merge-on-read Parquet table at ``location``, on any file system Spark can write to.

    Each write accepts an optional, monotonically increasing ``batch`` ID that is committed with the
    data. A restarted job uses it to skip completed batches; see :meth:`holds_batch`.

    Args:
        schema: The declared schema. Missing columns are filled with nulls, including in existing
            rows when a column is added. If omitted, the schema is inferred from the written data.
        keys: The merge keys for :meth:`upsert`, compared with null-safe equality. Files are sorted
            by these columns, which lets :meth:`read_for` skip row groups and pages.
        partition_by: The partition columns for each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._schemas: dict[_Commit, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live_commits())

    def last_batch(self) -> int | None:
        """Return the most recently committed batch ID, if any."""
        commits = self._live_commits()
        return commits[-1].batch if commits else None

    def holds_batch(self, batch: int) -> bool:
        """Return whether ``batch`` or a later batch has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch <= last_batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._merge(self._live_commits())

    def read_for(self, keys: DataFrame, *, unique: bool = False) -> DataFrame:
        """Return the current rows matching ``keys``, which contains some or all key columns.

        Values from its first column are pushed down to the scan as literals. If the keys are small
        enough to broadcast, remaining non-matching rows are filtered out before any shuffle. Set
        ``unique`` to skip the deduplication shuffles when the keys are already distinct.
        """
        keys_df = keys if unique else keys.distinct()
        key_count, key_filter = build_key_filter(keys_df)
        return self._merge(
            self._live_commits(), broadcast_if_small(keys_df, key_count), key_filter
        )

    def read_unmerged(self) -> DataFrame:
        """Scan all rows from the last replace onward, including superseded versions."""
        return self._scan(self._live_commits()).drop("commit", _DELETED)

    def last_written(self) -> DataFrame:
        """Return the rows inserted or updated by the last commit."""
        written_df = self._scan(self._live_commits()[-1:])
        return written_df.filter(F.isnull(_DELETED)).drop("commit", _DELETED)

    def last_displaced(self) -> DataFrame:
        """Return pre-images of the rows the last commit updated or deleted, if it was an upsert."""
        *previous_commits, last_commit = self._live_commits()
        if last_commit.mode != "upsert":
            return self.last_written().limit(0)
        keys_df = self._scan([last_commit]).select(*self.keys)
        return self._merge(
            previous_commits, broadcast_if_small(keys_df, keys_df.count())
        )

    def create(self) -> Table:
        """Create an empty table with the declared schema if it does not exist."""
        return self if self.exists() else self.replace(self.read())

    def replace(self, df: DataFrame, batch: int | None = None) -> Table:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, "replace", batch)

    def append(self, df: DataFrame, batch: int | None = None) -> Table:
        """Append ``df``, creating the table if it does not exist."""
        if self.keys and self._is_worth_compacting(self._live_commits()):
            self.compact()
        return self._write(df, "append", batch)

    def upsert(
        self, df: DataFrame, batch: int | None = None, delete_when: Column | None = None
    ) -> Table:
        """Upsert ``df`` as an incremental commit, replacing all existing rows with matching keys.

        Rows matching ``delete_when`` act as tombstones and only delete their key.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.location} needs keys to be upserted")
        delete_flag = F.when(F.lit(False) if delete_when is None else delete_when, True)
        df = df.withColumn(_DELETED, delete_flag)
        commits = self._live_commits()
        if not commits:
            return self.replace(df.filter(F.isnull(_DELETED)).drop(_DELETED), batch)
        if self._is_worth_compacting(commits):
            self.compact()
        return self._write(df, "upsert", batch)

    def compact(self) -> Table:
        """Rewrite the current snapshot as one commit, range-partitioned by its keys, if any."""
        return self.replace(
            sort_into_range_partitions(self.read(), self.keys)
            if self.keys
            else self.read()
        )

    def publish(
        self, name: str, partition: str = "", columns: Sequence[str] = ()
    ) -> None:
        """Publish the current snapshot as the external catalog table ``namespace.name``.

        Call this after each write that SQL readers should see. Use ``partition`` (formatted as
        ``column=value``) and ``columns`` to publish a subset of the table.
        """
        commits = self.create()._live_commits()
        if len(commits) > _MAX_PUBLISHED_COMMITS or any(
            c.mode == "upsert" for c in commits
        ):
            commits = self.compact()._live_commits()
        paths = [f"{self._path(commit)}/{partition}" for commit in commits]
        # An empty partition has no directory. Fall back to the _SUCCESS marker, which readers skip.
        paths = [path for path in paths if glob(self.spark, path)]
        paths = paths or [f"{self._path(commits[0])}/_SUCCESS"]
        relative_paths = ",".join(
            path.removeprefix(self.location).strip("/") for path in paths
        )
        location = (
            f"{self.location}/{{{relative_paths}}}" if len(paths) > 1 else paths[0]
        )
        df = self.read().select(*columns or "*")
        publish_external_table(self.spark, name, location, df.dtypes)

    def obsolete_folders(self) -> list[str]:
        """Return directories predating the current snapshot, which a retention job may delete."""
        live_commits = self._live_commits()
        cutoff = live_commits[0].number if live_commits else 0
        return [
            self._path(commit)
            for commit in self._list("commit=*")
            if commit.number < cutoff
        ]

    def _write(self, df: DataFrame, mode: str, batch: int | None) -> Table:
        if self.schema is not None:
            schema = _with_delete_flag(self.schema) if mode == "upsert" else self.schema
            df = add_missing_columns(df, schema).to(schema.toNullable())
        if "commit" in df.columns:
            raise ValueError(
                "The column name 'commit' is reserved for a table's folders"
            )
        if self.keys:
            df = df.sortWithinPartitions(*self.partition_by, *self.keys)
        commit_number = (
            max((commit.number for commit in self._list("commit=*")), default=0) + 1
        )
        commit = _Commit(
            commit_number, mode, self.last_batch() if batch is None else batch
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.keys:
            writer = writer.option("parquet.page.row.count.limit", _KEYED_PAGE_ROWS)
        writer.parquet(self._path(commit), partitionBy=self.partition_by or None)
        self._schemas = {commit: self.schema or df.drop(_DELETED).schema}
        return self

    def _merge(
        self,
        commits: Sequence[_Commit],
        keys_df: DataFrame | None = None,
        key_filter: str = "true",
    ) -> DataFrame:
        """Read ``commits`` without deleted or superseded rows, filtered to ``keys_df`` if given."""

        def scan_filtered(selected_commits: Sequence[_Commit]) -> DataFrame:
            df = self._scan(selected_commits)
            if keys_df is None:
                return df
            df = df.filter(key_filter)
            return skew_join(
                df, keys_df, keys_df.columns, "left_semi", match_nulls=True
            )

        current_df = scan_filtered(commits)
        if upserts := [commit for commit in commits if commit.mode == "upsert"]:
            current_df = skew_join(
                current_df.filter(F.isnull(_DELETED)),
                scan_filtered(upserts)
                .groupBy(*self.keys)
                .agg(F.max("commit").alias("last_change")),
                self.keys,
                "left_anti",
                match_nulls=True,
                condition=F.expr("commit < last_change"),
            )
        return current_df.drop("commit", _DELETED)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read ``commits``, including each row's delete flag and ``commit`` number."""
        schema = _with_delete_flag(self.schema or self._written_schema(commits))
        if not commits:
            return literal_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema.add("commit", "string"))
        df = reader.option("basePath", self.location).parquet(*map(self._path, commits))
        return df.withColumn(
            "commit", F.expr(f"int(left(commit, {_COMMIT_NUMBER_WIDTH}))")
        )

    def _written_schema(self, commits: Sequence[_Commit]) -> StructType:
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.location}")
        latest = commits[-1]
        if latest not in self._schemas:
            self._schemas[latest] = (
                self.spark.read.parquet(self._path(latest)).drop(_DELETED).schema
            )
        return self._schemas[latest]

    def _is_worth_compacting(self, commits: Sequence[_Commit]) -> bool:
        delta_paths = [self._path(commit) for commit in commits[1:]]
        if not delta_paths or len(delta_paths) % UPSERTS_PER_SIZE_CHECK:
            return False
        total_bytes = get_total_bytes(self.spark, map(self._path, commits))
        return (
            get_total_bytes(self.spark, delta_paths) >= COMPACTION_RATIO * total_bytes
        )

    def _live_commits(self) -> list[_Commit]:
        commits = self._list("commit=*/_SUCCESS")
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        return commits[start:]

    def _list(self, pattern: str) -> list[_Commit]:
        matches = map(
            _COMMIT_PATH.search, glob(self.spark, f"{self.location}/{pattern}")
        )
        return sorted(
            _Commit(
                int(match[1]), match[2], None if match[3] == "none" else int(match[3])
            )
            for match in matches
            if match
        )

    def _path(self, commit: _Commit) -> str:
        batch = "none" if commit.batch is None else commit.batch
        return f"{self.location}/commit={commit.number:0{_COMMIT_NUMBER_WIDTH}d}-{commit.mode}-{batch}"


def _with_delete_flag(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add(_DELETED, "boolean")


def get_output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    schema: StructType | str | None = None,
    keys: Sequence[str] = (),
) -> Table:
    """Return table ``name`` in ``output_dir``, or in a new shared subdirectory if none is given."""
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/{name}", schema, keys)
