"""File utilities built on the Hadoop FileSystem API, supporting any storage Spark can read."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LISTING_TASKS_PER_CORE = 4
_OPEN_COST_BYTES = 128 << 10


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, including hidden files that Spark's readers skip."""
    hadoop = spark._jvm.org.apache.hadoop
    path = hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not statuses:
        return []
    # Concatenate in the JVM to fetch all paths in one Py4J call instead of several per path.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString("\n").split("\n")


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files or directories."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return sum(
        path.getFileSystem(hadoop_conf).getContentSummary(path).getLength()
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths)
    )


def get_scan_bytes(scan_df: DataFrame) -> int:
    """Return the input size in bytes of a plain file scan, using Spark's existing file listing."""
    return int(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list more directories and read more small files per task.

    By default Spark starts a task per directory and per 32 files, and that overhead far exceeds the
    time to read small files. Settings already configured on the session are not overridden.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
