"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martflow.operators.rows import literal_rows
from martflow.plans.specs import read_sql_spec
from martflow.sources.catalog import Source


def at(seconds: float) -> datetime:
    """Return a timestamp ``seconds`` after the start of a DST gap in the test session time zone."""
    return datetime(2025, 3, 9, 2) + timedelta(seconds=seconds)


def add_source_file(
    data_dir: Path | str, source: Source, rows: Sequence | pa.Table
) -> None:
    """Append a Parquet file to a source. Rows are full tuples or mappings that may omit columns."""
    if not isinstance(rows, pa.Table):
        records = [
            dict(zip(source.columns, row)) if isinstance(row, tuple) else row
            for row in rows
        ]
        rows = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(source.schema))
        )
    source_dir = Path(source.path(str(data_dir)))
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, source_dir / f"part-{len(list(source_dir.iterdir())):04d}.parquet"
    )


def create_df(rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema in the active session."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return literal_rows(SparkSession.active(), records, schema)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_parquet_bytes(directory: Path | str) -> dict[Path, bytes]:
    """Read the raw bytes of every Parquet part file under ``directory``, keyed by path."""
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class TaskMetrics(NamedTuple):
    """Input records, shuffle read records and shuffle write bytes for one Spark task."""

    scanned_rows: int
    received_rows: int
    sent_bytes: int


def collect_task_metrics(action: Callable[[], object]) -> list[TaskMetrics]:
    """Call ``action`` and return the metrics of each Spark task it ran."""
    sc = SparkSession.active().sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    task_metrics = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        task_iter = jvm_sc.statusStore().taskList(stage_id, 0, 1_000_000).iterator()
        while task_iter.hasNext():
            if (metrics_option := task_iter.next().taskMetrics()).isDefined():
                metrics = metrics_option.get()
                input_rows = metrics.inputMetrics().recordsRead()
                shuffle_read_rows = metrics.shuffleReadMetrics().recordsRead()
                task_metrics.append(
                    TaskMetrics(
                        input_rows,
                        shuffle_read_rows,
                        metrics.shuffleWriteMetrics().bytesWritten(),
                    )
                )
    return task_metrics


def run_duckdb_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
                connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: Path | str) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and float rounding."""
    expected = run_duckdb_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    actual_rows = row_multiset(arrow_to_tuples(actual))
    expected_rows = row_multiset(arrow_to_tuples(expected))
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    message = f"{len(extra)} extra rows: {extra[:2]}; {len(missing)} missing rows: {missing[:2]}"
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), message


def assert_matches_spec(
    job: Callable, result_df: DataFrame, data_dir: Path | str
) -> None:
    """Assert that ``result_df`` matches the output of the job's SQL spec on the same tables."""
    assert_matches_sql(result_df.toArrow(), read_sql_spec(job), data_dir)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
