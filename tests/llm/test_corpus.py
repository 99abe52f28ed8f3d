"""Tests for holdout splits, stratified sampling and row replication."""

import zlib

import pytest
from pyspark.sql import functions as F

from martflow.llm import corpus
from martflow.llm.corpus import (
    apply_copy_counts,
    is_held_out,
    repeat_rows,
    sample_per_class,
    text_key,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_unchanged_rows, documents
from tests.support import row_multiset, create_df


def test_holdout_split_uses_crc32_of_doc_id(spark):
    ids = create_df([(None,), *((i,) for i in range(-5, 40))], "doc_id bigint")
    expected = [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(-5, 40)]
    assert row_multiset(ids.select("doc_id", is_held_out())) == row_multiset(
        [(None, False), *expected]
    )


def test_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 5, 'rare', if(id < 99, null, 'hot')) AS c"
    )
    sample = sample_per_class(df, "c", 40, seed=1).collect()
    assert row_multiset((row.c,) for row in sample) == {("rare",): 5, ("hot",): 20}
    assert row_multiset(
        sample_per_class(df.repartition(3), "c", 40, seed=1)
    ) == row_multiset(sample)
    with pytest.raises(ValueError, match="cannot hold"):
        sample_per_class(df, "id", 40, seed=1)


def test_apply_copy_counts_falls_back_to_shuffle_join(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "broadcast_if_small", lambda df, _: df)
    docs = documents(EDGE_CASE_ROWS)
    copy_counts = docs.select(
        "doc_id", text_key(), F.expr("nvl(pmod(doc_id, 3), 2) AS wanted")
    )
    actual = assert_unchanged_rows(
        apply_copy_counts(docs, copy_counts, F.sum("wanted")), docs
    )
    expected_counts = [
        2 if doc_id is None else doc_id % 3 for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert row_multiset(actual) == row_multiset(
        row for row, n in zip(EDGE_CASE_ROWS, expected_counts) for _ in range(n)
    )


def count_rows_per_partition(df):
    return row_multiset(df.select(F.spark_partition_id())).values()


def test_repeat_rows_distributes_copies_across_partitions(spark, tiny_groups):
    copy_counts = {
        "none": 0,
        "unknown": None,
        "one": 1,
        "a full lot": 5,
        "one more": 6,
        "hot": 403,
    }
    repeated = repeat_rows(
        create_df(copy_counts.items(), "name string, times int"), F.col("times")
    )
    assert row_multiset(repeated) == {
        (name, count): count for name, count in copy_counts.items() if count
    }
    assert max(count_rows_per_partition(repeated)) < 100


def test_apply_copy_counts_distributes_hot_key_across_partitions(spark, tiny_groups):
    rows = [(1, "single"), *200 * [(None, "again")]]
    docs = documents(rows)
    doubled = apply_copy_counts(
        docs, docs.select("doc_id", text_key()), 2 * F.count("*")
    )
    assert row_multiset(assert_unchanged_rows(doubled, docs)) == row_multiset(2 * rows)
    assert max(count_rows_per_partition(doubled)) < 100
