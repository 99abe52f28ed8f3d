"""SQL-style ``UPDATE`` and ``ADD COLUMN`` as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each column of ``schema`` that ``df`` lacks, filled with nulls."""
    existing = {name.lower() for name in df.columns}
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in existing
    }
    return df.withColumns(missing) if missing else df


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set ``values`` on the rows that satisfy ``condition``.

    As in SQL, the condition and all values are evaluated against the row before the update.
    """
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Set ``values`` on the target rows that match ``changes``, which must be unique on ``keys``.

    The values may reference columns from both sides. Null join keys never match.
    """
    changes = changes.withColumn("_matched", F.lit(True))
    updated = update_where(
        target.join(changes, list(keys), "left"), F.col("_matched"), values
    )
    return updated.drop(*(name for name in changes.columns if name not in keys))
