"""Test table storage and the default shared output directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow import session
from martflow.operators.rows import sort_into_range_partitions
from martflow.operators.updates import update_from, update_where
from martflow.sources import tables
from martflow.sources.files import get_scan_bytes
from martflow.sources.tables import Table
from tests.support import row_multiset, read_parquet_bytes, create_df

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, keys=["id"])


def rows(*values):
    return create_df(values, SCHEMA)


def test_missing_table_reads_as_empty_when_schema_is_declared(spark, table):
    assert not table.exists() and table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, table.location).read()
    table.create()
    assert Table(spark, table.location).read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.replace(rows((1, "a"))).read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert row_multiset(table.read()) == row_multiset([(2, "a")])
    assert row_multiset(snapshot_df) == row_multiset([(1, "a")])
    assert len(table.obsolete_folders()) == 1


def test_upserts_and_appends_apply_in_order(table):
    table.append(
        rows((1, "old"), (1, "old too"), (2, "gone"), (None, "old"), (3, "kept"))
    )
    changes_df = rows((1, "new"), (2, "delete"), (None, None), (9, "delete"))
    table.upsert(changes_df, delete_when=F.col("name") == "delete")
    assert row_multiset(table.last_written()) == row_multiset(
        [(1, "new"), (None, None)]
    )
    assert row_multiset(table.last_displaced().select("id")) == {
        (1,): 2,
        (2,): 1,
        (None,): 1,
    }
    table.append(rows((2, "back")))
    assert row_multiset(table.read()) == row_multiset(
        [(1, "new"), (2, "back"), (3, "kept"), (None, None)]
    )
    keys_df = rows((1, None), (None, None)).select("id")
    assert row_multiset(table.read_for(keys_df)) == row_multiset(
        [(1, "new"), (None, None)]
    )


@pytest.mark.parametrize("count", [0, 3, 300, 600_000])
def test_key_lookup_returns_only_matching_rows_for_any_key_count(spark, table, count):
    stored_rows = [(None, "null"), *((i, "x") for i in range(-2, 700))]
    table.replace(rows(*stored_rows))
    keys_df = spark.range(2 * count).selectExpr("nullif(id - id % 2, 0) AS id")
    lookup_keys = {None, *range(2, 2 * count, 2)} if count else set()
    assert row_multiset(table.read_for(keys_df)) == row_multiset(
        row for row in stored_rows if row[0] in lookup_keys
    )


def test_failed_write_leaves_rows_and_batch_id_unchanged(spark, table):
    table.replace(rows((1, "a")), batch=1)
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id", "if(id = 7, raise_error('stopped'), 'b') AS name"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, batch=2)
    assert row_multiset(table.read()) == row_multiset([(1, "a")])
    assert table.holds_batch(1) and not table.holds_batch(2)
    assert row_multiset(table.upsert(rows((1, "b")), batch=2).read()) == row_multiset(
        [(1, "b")]
    )


def test_repeated_upserts_trigger_compaction_and_preserve_batch_id(table, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SIZE_CHECK", 2)
    for batch_id in range(4):
        table.upsert(rows((0, str(batch_id)), (batch_id + 1, "x")), batch_id)
    assert len(table.obsolete_folders()) == 3
    assert row_multiset(table.compact().read()) == row_multiset(
        [(0, "3"), *((i, "x") for i in range(1, 5))]
    )
    assert table.last_batch() == 3


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SIZE_CHECK", 1)
    table.replace(spark.range(50_000)).upsert(rows((1, "a"))).upsert(rows((2, "b")))
    assert table.obsolete_folders() == []


def test_missing_and_added_columns_read_as_null(spark, table):
    table.append(spark.range(1))
    evolved_table = Table(spark, table.location, f"{SCHEMA}, note string")
    assert row_multiset(evolved_table.read()) == row_multiset([(0, None, None)])


def test_published_table_can_be_queried_by_name(spark, table):
    table.replace(rows((1, "a"))).upsert(rows((1, "b"))).publish("analytics.names")
    assert row_multiset(spark.sql("SELECT * FROM analytics.names")) == row_multiset(
        [(1, "b")]
    )
    renamed_aggregate_df = table.read().agg({"id": "sum"}).toDF("total")
    Table(spark, f"{table.location}_total").replace(renamed_aggregate_df).publish(
        "analytics.names"
    )
    assert row_multiset(spark.sql("SELECT total FROM analytics.names")) == row_multiset(
        [(1,)]
    )


def test_publish_does_not_drop_managed_table(spark, table):
    spark.range(3).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="not an external table"):
        table.publish("owned")
    assert spark.table("owned").count() == 3


def test_range_partitioning_writes_disjoint_sorted_files_and_splits_hot_key(
    spark, table, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, hash(id)) AS id"
    )
    table.replace(sort_into_range_partitions(skewed_df, ["id"]))
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist()
        for path in read_parquet_bytes(table.location)
    )
    all_ids = [value for ids in ids_per_file for value in ids]
    assert all_ids == sorted(all_ids)
    assert max(map(len, ids_per_file)) < 2500


def test_updates_use_original_values_and_do_not_match_null_keys(spark):
    target_df = create_df([(1, 2), (3, 4), (None, 6)], "a int, b int")
    swapped_df = update_where(
        target_df, F.col("a") < 2, {"a": F.col("b"), "b": F.col("a")}
    )
    assert row_multiset(swapped_df) == row_multiset([(2, 1), (3, 4), (None, 6)])
    changes_df = create_df([(3, 10), (None, 10)], "a int, more int")
    updated_df = update_from(
        target_df, changes_df, ["a"], {"b": F.col("b") + F.col("more")}
    )
    assert row_multiset(updated_df) == row_multiset([(1, 2), (3, 14), (None, 6)])


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    first_dir = session.resolve_output_dir(spark, None)
    second_dir = session.resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_iteration_keeps_size_estimate_constant(spark):
    state_df, size_estimates = spark.range(3), set()
    for _ in range(3):
        state_df = session.checkpoint_iteration(state_df.join(state_df, "id"))
        size_estimates.add(get_scan_bytes(state_df))
    assert len(size_estimates) == 1 and state_df.count() == 3


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
