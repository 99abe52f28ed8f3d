"""Exactly-once bulk loading of unquoted CSV files into typed raw tables.

The format: lines end at LF or CRLF, the first line is a header, every comma separates fields,
quotes are ordinary characters, nothing is trimmed and an empty field is null. Spark's CSV reader is
not used because it provides no line numbers and parses numbers and dates more leniently.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.times import time_literal, utc_now
from martflow.operators.joins import skew_join
from martflow.operators.ordered import with_group_row_number
from martflow.operators.skew import max_group_rows
from martflow.sources.catalog import Source
from martflow.sources.files import packing_small_files
from martflow.sources.tables import Table

WRONG_FIELD_COUNT = "wrong field count"
LINES_PER_BLOCK = 5_000
FILES_PER_WRITE = 20_000

# Patterns that a non-empty field must match before it is cast. Year 0000 is invalid.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into ``line_no`` and ``line``, deduplicating files by ``file_path``.

    Files are split into blocks first, so the deduplication shuffle also distributes a large file
    across tasks. A file with null or empty text produces one empty line.
    """
    other_cols = [name for name in files_df.columns if name != "file_text"]
    lines_sql = r"split(replace(coalesce(file_text, ''), '\r\n', '\n'), '\n')"
    blocks_sql = f"""transform(
        sequence(0, int((size(lines) - 1) div {LINES_PER_BLOCK})),
        block_no -> slice(lines, block_no * {LINES_PER_BLOCK} + 1, {LINES_PER_BLOCK}))"""
    return (
        files_df.selectExpr(*other_cols, f"{lines_sql} AS lines")
        .selectExpr(*other_cols, f"posexplode({blocks_sql}) AS (block_no, block)")
        .dropDuplicates(["file_path", "block_no"])
        .selectExpr(*other_cols, "block_no", "posexplode(block) AS (place, line)")
        .selectExpr(
            *other_cols, f"block_no * {LINES_PER_BLOCK}L + place + 1 AS line_no", "line"
        )
    )


def _read_numbered_lines(text: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Filter a text scan to ``uris`` and add line numbers. Large files are read in parallel."""
    uris_sql = ", ".join(f'"{uri}"' for uri in uris)
    filtered_df = text.filter(f"_metadata.file_path IN ({uris_sql})")
    lines_df = filtered_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        r"regexp_replace(value, r'\r\z', '') AS line",
    )
    # A file's size in bytes bounds its line count, so skew detection can skip small files.
    large_files_df = filtered_df.filter(
        f"_metadata.file_size > {max_group_rows(text.sparkSession)}"
    )
    order_by = ["file_block_start", "place"]
    sizing_df = large_files_df.select("_metadata.file_path")
    return with_group_row_number(
        lines_df, ["file_path"], order_by, "line_no", sizing_df
    )


def _file_columns(source: Source) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in source.columns.items()
        if name != source.loaded_at
    }


def _is_castable_sql(index: int, dtype: str) -> str:
    field = f"fields[{index}]"
    return f"""({field} = '' OR (
        {field} RLIKE r'{_TYPE_PATTERNS.get(dtype, "")}'
        AND try_cast({field} AS {dtype}) IS NOT NULL))"""


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Drop empty data lines and add the ``fields`` array, which is null for header lines."""
    return lines_df.filter("line_no = 1 OR line != ''").withColumn(
        "fields", F.expr("if(line_no > 1, split(line, ','), null)")
    )


def rejection_reason(source: Source) -> Column:
    """Return the reason ``fields`` fails validation against the source schema, or null if valid."""
    columns = _file_columns(source)
    cases = [f"WHEN array_size(fields) != {len(columns)} THEN '{WRONG_FIELD_COUNT}'"]
    cases += [
        f"WHEN NOT {_is_castable_sql(i, dtype)} THEN 'bad {name}'"
        for i, (name, dtype) in enumerate(columns.items())
        if dtype != "string"
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


class RawTable:
    """A source's typed rows, quarantined lines and manifest of loaded files.

    All three are partitions of one table, so a load reads its files once and commits them in a
    single write. Each file is therefore loaded atomically, even if the job is interrupted. A file's
    header line serves as its manifest entry, in the ``receipt`` partition.
    """

    def __init__(self, spark: SparkSession, folder: str, source: Source) -> None:
        self.source = source
        schema = (
            f"file_path string, line_no bigint, {source.schema},"
            " line string, reason string, outcome string"
        )
        self.table = Table(
            spark, f"{folder}/{source.table}", schema, partition_by=["outcome"]
        )

    def rows(self) -> DataFrame:
        """Return the accepted lines as typed rows with their file path and line number."""
        return self._part("accepted").select(
            "file_path", "line_no", *self.source.columns
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file path, line number, text and reason."""
        return self._part("quarantined").select(
            "file_path", "line_no", "line", "reason"
        )

    def loaded_files(self) -> DataFrame:
        """Return the paths of all loaded files."""
        return self._part("receipt").select("file_path")

    def load(self, files_df: DataFrame, loaded_at: Column | None = None) -> RawTable:
        """Load new files from ``files_df``, which has ``file_path`` and ``file_text`` columns.

        ``loaded_at`` populates the source's load timestamp column and defaults to the current UTC
        time. It may reference additional columns of ``files_df``.
        """
        return self._append(
            split_files_into_lines(self._not_loaded(files_df)), loaded_at
        )

    def load_path(self, path: str, loaded_at: Column | None = None) -> RawTable:
        """Load new files under a directory or glob, with one write per ``FILES_PER_WRITE`` files.

        Only the file listing is compared with the manifest, so loaded files are not reopened.
        """
        spark = self.table.spark
        with packing_small_files(spark):
            files_df = spark.read.load(
                path, format="binaryFile", recursiveFileLookup=True
            )
            paths_df = files_df.select("_metadata.file_path")
            text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            for batch in batched(
                self._not_loaded(paths_df).toLocalIterator(), FILES_PER_WRITE
            ):
                self._append(
                    _read_numbered_lines(text_df, [row.file_path for row in batch]),
                    loaded_at,
                )
        return self

    def publish(self, name: str) -> None:
        """Publish the currently accepted rows as the catalog table ``name``."""
        self.table.publish(name, "outcome=accepted", list(self.source.columns))

    def _part(self, outcome: str) -> DataFrame:
        return self.table.read().filter(F.col("outcome") == outcome)

    def _not_loaded(self, df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return df
        return skew_join(df, self.loaded_files(), ["file_path"], "left_anti")

    def _append(self, lines_df: DataFrame, loaded_at: Column | None) -> RawTable:
        columns = {
            name: F.expr(
                f"nullif(if(reason IS NULL, get(fields, {i}), ''), '')"
            ).try_cast(dtype)
            for i, (name, dtype) in enumerate(_file_columns(self.source).items())
        }
        if self.source.loaded_at:
            load_timestamp = time_literal(utc_now()) if loaded_at is None else loaded_at
            columns[self.source.loaded_at] = load_timestamp
        columns["line"] = F.expr("if(reason IS NULL, null, line)")
        columns["outcome"] = F.expr("""CASE WHEN line_no = 1 THEN 'receipt'
                    WHEN reason IS NULL THEN 'accepted'
                    ELSE 'quarantined' END""")
        validated_df = split_fields(lines_df).withColumn(
            "reason", rejection_reason(self.source)
        )
        self.table.append(validated_df.withColumns(columns))
        return self
