"""Corpus utilities: readers, document keys, training samples, and row filtering and replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.operators.rows import first_per_key
from martflow.operators.skew import max_group_rows
from martflow.session import checkpoint
from martflow.sources.files import get_scan_bytes

# Ids may be null or duplicated, so a document is identified by its id and a hash of its text.
DOCUMENT_KEY = ("doc_id", "text_key")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FOLDS = 5
_SAMPLE_HASH_RANGE = 1 << 52


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs for parallelism."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which holds a ``toxic`` label for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that fits in one input split, to avoid processing it on a single core."""
    spark = df.sparkSession
    if (
        get_scan_bytes(df)
        < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MiB unless a limit is already set, and return ``df``.

    By default a text batch can reach 64 MiB, and the executor and its Python worker each hold
    several off-heap copies of it.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, 4 << 20)
    return df


def text_key() -> Column:
    """Return the text hash used in ``DOCUMENT_KEY``. It is never null."""
    return F.xxhash64("text").alias("text_key")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


def sample_per_class(df: DataFrame, label: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, using an equal quota per class.

    Sampling uses a content hash, so it is independent of partitioning, and duplicate rows count
    once. Each class is downsampled to about twice its quota before the shuffle.
    """
    labelled = df.filter(F.col(label).isNotNull())
    class_counts = checkpoint(
        labelled.groupBy(label).agg(F.count("*").alias("_class_rows"))
    )
    num_classes = class_counts.count()
    if num_classes > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold {num_classes} values of {label}"
        )
    quota = max_rows // max(num_classes, 1)
    sample_key = (
        F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )
    candidates = (
        labelled.join(broadcast_if_small(class_counts, num_classes), label)
        .withColumn("_draw", sample_key)
        .filter(F.col("_draw") * F.col("_class_rows") < 2 * quota + 20)
        .distinct()
    )
    row_num = F.row_number().over(Window.partitionBy(label).orderBy("_draw"))
    return (
        candidates.withColumn("_place", row_num)
        .filter(f"_place <= {quota}")
        .select(*df.columns)
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Emit each row ``num_copies`` times; the count may be zero or a large share of the corpus.

    A row's copies are split into chunks of at most ``spark.martflow.maxGroupRows``. The chunks are
    repartitioned before being exploded, so no single task has to hold or emit every copy.
    """
    spark = df.sparkSession
    chunk_size = max_group_rows(spark)
    with_counts = df.withColumn("_times", num_copies.cast("long")).filter("_times > 0")
    chunks = with_counts.withColumn(
        "_done", F.expr(f"explode(sequence(0L, _times - 1, {chunk_size}L))")
    )
    repartitioned = chunks.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return _explode_copies(
        repartitioned, F.expr(f"least(_times - _done, {chunk_size})")
    ).drop("_times", "_done")


def _explode_copies(df: DataFrame, num_copies: Column) -> DataFrame:
    copies = F.explode(F.array_repeat(F.lit(True), num_copies.cast("int")))
    return df.withColumn("_copy", copies).drop("_copy")


def apply_copy_counts(
    docs: DataFrame,
    decisions: DataFrame,
    num_copies: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Drop, keep or replicate the rows of ``docs``, preserving all columns.

    Only the counts of changed or duplicated documents are joined back. If there are few, they are
    broadcast, which avoids shuffling the text.

    Args:
        decisions: One row per row of ``docs``, with the ``DOCUMENT_KEY`` and ``also_by`` columns.
        num_copies: An aggregate over one key's decisions that gives its output row count. If
            several rows share the key, one representative row is used.
    """
    keys = [*DOCUMENT_KEY, *also_by]
    copy_counts = decisions.groupBy(*keys).agg(
        F.count("*").alias("rows"), num_copies.alias("copies")
    )
    changes = checkpoint(copy_counts.filter("rows != 1 OR copies != 1"))
    num_changes, num_duplicate_keys = changes.selectExpr(
        "count(*)", "count_if(rows > 1)"
    ).first()

    keyed_docs = docs.select(
        "doc_id", text_key(), *also_by, F.struct("*").alias("document")
    )
    joined = skew_join(
        keyed_docs,
        broadcast_if_small(changes, num_changes),
        keys,
        "left",
        match_nulls=True,
    )
    result_df = _explode_copies(
        joined.filter("nvl(rows, 1) = 1"), F.coalesce("copies", F.lit(1))
    )
    if num_duplicate_keys:
        deduped = first_per_key(
            joined.filter("rows > 1"), keys, [F.to_json("document")]
        )
        result_df = result_df.unionByName(repeat_rows(deduped, F.col("copies")))
    return result_df.select("document.*")
