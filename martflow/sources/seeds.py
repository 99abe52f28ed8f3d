"""Seeds: small, manually maintained lookup tables loaded from quoted CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.sources.tables import Table

# Spark reads any field equal to ``nullValue`` as null. Use a sentinel that never occurs in the data
# so that only unquoted empty fields become null and quoted ones remain empty strings.
_SEED_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\x00martflow:null",
    "mode": "FAILFAST",
}


def load_seed(csv_path: str, table: Table) -> DataFrame:
    """Overwrite ``table`` with a CSV file, parsed using the table's declared schema.

    A header mismatch or malformed line fails the load and leaves the existing data unchanged.
    """
    if table.schema is None:
        raise ValueError(f"The seed table at {table.location} needs a declared schema")
    seed_df = (
        table.spark.read.schema(table.schema).options(**_SEED_CSV_OPTIONS).csv(csv_path)
    )
    return table.replace(seed_df).read()
