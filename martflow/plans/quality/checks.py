"""Generic data quality checks. Each returns its violations; an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import anti_join


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.isnull(column))


def find_duplicate_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate values of ``columns`` with their ``row_count``, ignoring nulls."""
    counts = (
        df.dropna(subset=columns).groupBy(*columns).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    """Return non-null values of ``column`` not in ``accepted_values``, with their ``row_count``."""
    invalid_df = df.filter(~F.col(column).isin(list(accepted_values)))
    return invalid_df.groupBy(column).agg(F.count("*").alias("row_count"))


def orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``parent_df``."""
    parent_keys = parent_df.select(F.col(parent_column).alias(column))
    return anti_join(df.filter(F.isnotnull(column)), parent_keys, [column])


def find_negative_totals(df: DataFrame, column: str, per: str) -> DataFrame:
    """Sum ``column`` by ``per`` and return the groups with a negative ``total_<column>``."""
    total_column = f"total_{column}"
    return (
        df.groupBy(per)
        .agg(F.sum(column).alias(total_column))
        .filter(F.col(total_column) < 0)
    )
