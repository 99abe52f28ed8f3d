"""Models, their four materialization strategies, and the seeds and snapshots they depend on."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.incremental import (
    MergeRule,
    append_new_rows,
    merge_new_rows,
    filter_after_cursor,
)
from martflow.operators.rows import sort_into_range_partitions
from martflow.operators.snapshots import update_snapshot
from martflow.session import resolve_output_dir
from martflow.sources.catalog import Source
from martflow.sources.seeds import load_seed
from martflow.sources.tables import Table

MATERIALIZATIONS = ("view", "table", "incremental", "ephemeral")


@dataclass(frozen=True)
class Seed:
    """A lookup table that is fully reloaded from a CSV file using the DDL ``schema``."""

    name: str
    csv_path: str
    schema: str


@dataclass(frozen=True)
class Snapshot:
    """The SCD Type 2 history of the ``tracked`` columns in a source of full extracts."""

    name: str
    source: Source
    keys: Sequence[str]
    tracked: Sequence[str]
    time: str


# A model dependency. A string refers to another model by name.
Node = Source | Seed | Snapshot | str


@dataclass(frozen=True)
class Model:
    """A named transformation.

    Attributes:
        select: Takes one DataFrame per parent and returns the model's DataFrame.
        parents: Declared sources, seeds and snapshots, and other models by name.
        materialization: A ``view`` is registered as a temporary view and stores no rows. A
            ``table`` is fully rebuilt. An ``incremental`` table loads the rows after its
            ``cursor``, upserting them if ``merge`` is set and appending them otherwise. An
            ``ephemeral`` model is inlined into downstream models and creates no table or view.
        cluster_by: Columns by which a table is clustered to speed up lookups.
    """

    name: str
    select: Callable[..., DataFrame]
    parents: Sequence[Node]
    materialization: str = "view"
    cluster_by: Sequence[str] = ()
    cursor: str | None = None
    merge: MergeRule | None = None

    def __post_init__(self) -> None:
        if self.materialization not in MATERIALIZATIONS:
            raise ValueError(
                f"{self.name}: unknown materialization {self.materialization!r}"
            )
        if self.materialization == "incremental" and not self.cursor:
            raise ValueError(f"{self.name}: an incremental model needs a cursor column")

    @property
    def is_stored(self) -> bool:
        """Whether the model is persisted as a table."""
        return self.materialization in ("table", "incremental")


class Project:
    """A collection of models that share a set of sources and an output directory.

    Args:
        models: Models in topological order, parents first.
        read_source: Returns the DataFrame for a declared source.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        models: Sequence[Model],
        read_source: Callable[[Source], DataFrame],
        output_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.models: dict[str, Model] = {}
        self._tables: dict[str, Table] = {}
        self._refreshed: dict[str, DataFrame] = {}
        self._read_source = read_source
        self._output_dir = output_dir
        for model in models:
            for parent in model.parents:
                if isinstance(parent, str) and parent not in self.models:
                    raise ValueError(
                        f"{model.name} must be declared after its parent {parent}"
                    )
            self.models[model.name] = model

    @cached_property
    def folder(self) -> str:
        """The directory where the project's tables are stored."""
        return resolve_output_dir(self.spark, self._output_dir)

    def table(self, name: str) -> Table:
        """Return the table that stores a model."""
        if name not in self._tables:
            merge_rule = self.models[name].merge
            keys = merge_rule.natural_keys if merge_rule else ()
            self._tables[name] = Table(self.spark, f"{self.folder}/{name}", keys=keys)
        return self._tables[name]

    def select(self, name: str) -> DataFrame:
        """Apply a model's transformation to the current data of its parents."""
        model = self.models[name]
        return model.select(*map(self.ref, model.parents))

    def node_id(self, node: Node) -> str:
        """Return a node's id in the audit log: ``<kind>.<project>.<name>``."""
        if isinstance(node, str):
            return f"model.{self.name}.{node}"
        return f"{type(node).__name__.lower()}.{self.name}.{node.name}"

    def ref(self, node: Node) -> DataFrame:
        """Read a dependency. A table that has not been built yet is computed inline.

        A seed or snapshot is refreshed when it is first read after :meth:`expire_inputs`.
        """
        if isinstance(node, Source):
            return self._read_source(node)
        if isinstance(node, Seed | Snapshot):
            if node.name not in self._refreshed:
                self._refreshed[node.name] = self._update_input(node)
            return self._refreshed[node.name]
        if self.models[node].is_stored and self.table(node).exists():
            return self.table(node).read()
        return self.select(node)

    def build(self, name: str, full_refresh: bool = False) -> DataFrame:
        """Materialize one model and return it. ``full_refresh`` rebuilds an incremental table."""
        return self.materialize(name, self.select(name), full_refresh)

    def materialize(
        self, name: str, df: DataFrame, full_refresh: bool = False
    ) -> DataFrame:
        """Materialize a model like :meth:`build`, using ``df`` as its transformation's output."""
        model = self.models[name]
        if model.materialization == "ephemeral":
            return df
        if model.is_stored:
            table = self.table(name)
            if model.materialization == "table":
                cluster_keys = model.cluster_by
                table.replace(
                    sort_into_range_partitions(df, cluster_keys) if cluster_keys else df
                )
            elif model.merge:
                merge_new_rows(table, df, model.cursor, model.merge, full_refresh)
            else:
                append_new_rows(table, df, model.cursor, full_refresh)
            df = table.read()
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def refresh(self, name: str) -> DataFrame:
        """Rebuild a model's existing upstream tables, then build the model."""
        required = {name}
        for model in reversed(self.models.values()):
            if model.name in required:
                required.update(
                    parent for parent in model.parents if isinstance(parent, str)
                )
        for ancestor, model in self.models.items():
            if (
                ancestor in required - {name}
                and model.is_stored
                and self.table(ancestor).exists()
            ):
                self.build(ancestor)
        return self.build(name)

    def has_new_rows(self, name: str) -> bool:
        """Return whether an incremental model has new rows to load."""
        cursor = self.models[name].cursor
        return not filter_after_cursor(
            self.table(name), self.select(name), cursor
        ).isEmpty()

    def expire_inputs(self) -> None:
        """Invalidate cached seeds and snapshots so they are refreshed on the next read."""
        self._refreshed.clear()

    def _update_input(self, node: Seed | Snapshot) -> DataFrame:
        location = f"{self.folder}/{node.name}"
        if isinstance(node, Seed):
            return load_seed(node.csv_path, Table(self.spark, location, node.schema))
        return update_snapshot(
            location, self.ref(node.source), node.keys, node.tracked, node.time
        )
