"""Register tables and views as ``namespace.name`` in the session catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def publish_external_table(
    spark: SparkSession, name: str, location: str, columns: Sequence[tuple[str, str]]
) -> None:
    """Register external table ``name`` over the Parquet directories matching the glob ``location``.

    If ``columns`` is unchanged, an existing table switches to the new location atomically. Managed
    tables are never replaced, because dropping one would delete its data files.
    """
    _create_namespace(spark, name)
    quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if [
            (col.name, col.dataType) for col in spark.catalog.listColumns(name)
        ] == list(columns):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_location}")
            return
        spark.sql(f"DROP TABLE {name}")
    schema_ddl = ", ".join(f"`{column}` {data_type}" for column, data_type in columns)
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet"
        f" OPTIONS (recursiveFileLookup true) LOCATION {quoted_location}"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace view ``name``. ``query`` may reference only catalog tables and views."""
    _create_namespace(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _create_namespace(spark: SparkSession, name: str) -> None:
    if namespace := name.rpartition(".")[0]:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
