"""Mergeable sketches for distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets: a standard error of about 0.8% in at most 16 KB per sketch.
_BUCKET_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return F.expr(
        f"hll_sketch_agg(if(`{column}` IS NULL, null, xxhash64(`{column}`)), {_BUCKET_BITS})"
    )
