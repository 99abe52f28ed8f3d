"""Dry-run validation of the CSV load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.sources.catalog import Source
from martflow.sources.landing import (
    WRONG_FIELD_COUNT,
    rejection_reason,
    split_fields,
    split_files_into_lines,
)


def validate_files(files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Count invalid lines per file in ``sources`` and report the first to fail a strict load."""
    dataset = F.col("dataset")
    source_files = files.filter(dataset.isin([source.dataset for source in sources]))
    reason = F.coalesce(
        *(
            F.when(dataset == source.dataset, rejection_reason(source))
            for source in sources
        )
    )
    return (
        split_fields(split_files_into_lines(source_files))
        .withColumn("reason", reason)
        .groupBy("file_path", "dataset")
        .agg(
            F.expr("count_if(line_no > 1) AS data_lines"),
            F.expr(f"count_if(reason = '{WRONG_FIELD_COUNT}') AS wrong_width"),
            F.expr(f"count_if(reason != '{WRONG_FIELD_COUNT}') AS bad_values"),
            F.expr("min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line"),
        )
        .selectExpr("*", "if(first_bad_line IS NULL, 'pass', 'fail') AS status")
    )
