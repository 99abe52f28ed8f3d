"""Helpers to deduplicate, sort and union DataFrames, and to build literals and key filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_LISTED_KEYS = 200


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null is treated as a regular key.

    Spark plans this pattern with a partial window group limit: every input task keeps one row per
    key before the shuffle, so a hot key shuffles at most one row from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``sort_keys`` per key, with nulls ranked lowest."""
    return first_per_key(df, keys, [F.desc_nulls_last(key) for key in sort_keys])


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``. Without ``num_partitions``, data size sets the count.

    The ranges are disjoint, so a lookup on the written files can skip all but one. The input
    partition ID is the last range key: it lets equal rows span several ranges and is stable across
    task retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn("_input_partition", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order_by, "_input_partition")
        .drop("_input_partition")
        .sortWithinPartitions(*order_by)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker to read. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def aggregate_to_literal(df: DataFrame, aggregate: Column) -> Column | None:
    """Evaluate an aggregate to a literal for file skipping in other scans, or ``None`` if null."""
    result = df.agg(aggregate.alias("value"))
    text = result.selectExpr("string(value)").first()[0]
    return None if text is None else F.lit(text).cast(result.schema["value"].dataType)


def build_key_filter(keys_df: DataFrame) -> tuple[int, str]:
    """Return the row count of ``keys_df`` and a SQL predicate matching all its first-column values.

    The predicate is a literal IN list for a few keys and a min/max range otherwise. Unlike a join,
    it enables file skipping when scanning another table.
    """
    name, data_type = keys_df.dtypes[0]

    def to_literal(hex_text: str | None) -> str:
        return (
            "null"
            if hex_text is None
            else f"cast(string(x'{hex_text}') AS {data_type})"
        )

    values = keys_df.selectExpr(f"hex(string(`{name}`))").take(_MAX_LISTED_KEYS + 1)
    if (count := len(values)) <= _MAX_LISTED_KEYS:
        in_list = (
            ", ".join(sorted({to_literal(value) for (value,) in values})) or "null"
        )
        predicate = f"IN ({in_list})"
    else:
        bounds = (f"hex(string({bound}(`{name}`)))" for bound in ("min", "max"))
        count, low, high = keys_df.selectExpr("count(*)", *bounds).first()
        predicate = f">= {to_literal(low)} AND `{name}` <= {to_literal(high)}"
    return count, f"`{name}` IS NULL OR `{name}` {predicate}"
