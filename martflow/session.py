"""Spark session defaults and the shared directory for checkpoints and default outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams never drop late rows, so state grows with the key count and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; entries of ``conf`` override them."""
    builder = SparkSession.builder.appName("martflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without the setting gets a temporary folder. On a cluster that would
    scatter the files over the machines, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="martflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/martflow-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and discard the plan statistics, for use in iterative self-joins.

    :func:`checkpoint` retains the plan's size estimate, which every self-join squares. After about
    twenty iterations, multiplying these estimates takes minutes.
    """
    spark = rows.sparkSession
    jdf = checkpoint(rows)._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    no_stats_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(no_stats_jdf, spark)


def checkpoint_counted(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint_iteration` and also count the rows matching the SQL ``condition``."""
    checkpointed_df = checkpoint_iteration(rows)
    return checkpointed_df, checkpointed_df.filter(condition).count()
