"""Tests for ordered operators and joins on data with skewed keys."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from martflow.operators import ordered
from martflow.operators.joins import fan_out_join, skew_join
from martflow.operators.rows import latest_per_key
from tests.support import row_multiset, get_executed_plan, create_df

_random = random.Random(7)
ROWS = [
    (
        _random.choice(["hot", "hot", None, f"k{i % 40}"]),
        i,
        _random.choice([None, None, None, i]),
    )
    for i in _random.sample(range(400), 400)
]
SCHEMA = "key string, place int, value int"


def groups_by_descending_place():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), -row[1]))
    return [list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.fixture(params=["windows", "ranges"])
def either_plan(request, spark):
    if request.param == "ranges":
        request.getfixturevalue("tiny_groups")


@pytest.fixture
def eager_skew_handling(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def skewed(spark):
    df = spark.range(40_000, numPartitions=8)
    return df.selectExpr("if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value")


def test_running_totals_and_previous_values_match_reference(either_plan):
    expected = []
    for rows in groups_by_descending_place():
        total, previous = 0, None
        for key, place, value in rows:
            total += place
            expected.append((key, place, value, total, previous))
            previous = previous if value is None else value
    result_df = ordered.with_running_values(
        create_df(ROWS, SCHEMA),
        ["key"],
        [F.desc("place")],
        totals={"total": F.col("place")},
        previous={"previous": F.col("value")},
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_collected_lists_preserve_sort_order(either_plan):
    result_df = ordered.collect_in_order(
        create_df(ROWS, SCHEMA),
        ["key"],
        [F.desc("place")],
        lists={"listed": F.col("value")},
        totals={"size": F.lit(1)},
    )
    assert {key: (values, size) for key, values, size in result_df.collect()} == {
        rows[0][0]: ([value for _, _, value in rows if value is not None], len(rows))
        for rows in groups_by_descending_place()
    }


def test_as_of_join_matches_reference(either_plan):
    facts = [(key, place // 10) for key, place, _ in ROWS] + [
        ("hot", None),
        ("hot", -1),
    ]
    states = [(key, place // 10, value) for key, place, value in ROWS[::3]]

    def get_value_as_of(key, time):
        candidates = [
            (valid_from, value is not None, value)
            for state_key, valid_from, value in states
            if None not in (key, time) and state_key == key and valid_from <= time
        ]
        return max(candidates)[2] if candidates else None

    joined_df = ordered.as_of_join(
        create_df(facts, "key string, place int"),
        create_df(states, SCHEMA),
        ["key"],
        "place",
        ["value"],
    )
    assert row_multiset(joined_df) == row_multiset(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


def test_group_row_number_distributes_identical_rows_across_partitions(
    spark, tiny_groups
):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "id < 0 AS key", "id < 0 AS at"
    )
    numbered_df = ordered.with_group_row_number(
        duplicates_df, ["key"], ["at"], "number"
    )
    rows = numbered_df.select("number", F.spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in rows) == list(range(1, 8001))
    assert len({partition_id for _, partition_id in rows}) > 2


def test_global_row_number_avoids_single_partition(spark, tiny_groups):
    numbered_df = ordered.with_global_row_number(
        create_df(ROWS, SCHEMA), [F.desc("place")], "number"
    )
    assert row_multiset(numbered_df.select("place", "number")) == row_multiset(
        (i, 400 - i) for i in range(400)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 2
    assert (
        ordered.with_global_row_number(
            create_df([], SCHEMA), ["place"], "number"
        ).count()
        == 0
    )


def test_latest_per_key_deduplicates_before_shuffle(spark):
    plan = get_executed_plan(latest_per_key(skewed(spark), ["key"], ["value"]))
    assert "Partial" in plan.partition("Exchange")[2]


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, eager_skew_handling):
    facts_df = skewed(spark)
    counts_df = facts_df.groupBy("key").count()
    plain_join_df = facts_df.join(counts_df, "key", "left")
    skew_join_df = skew_join(facts_df, counts_df, ["key"], "left")
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(
        skew_join_df.groupBy("key").agg(F.max("value"), F.max("count"))
    )
    assert row_multiset(skew_join_df) == row_multiset(plain_join_df)


def test_fan_out_join_splits_hot_key_on_right_side(
    spark, eager_skew_handling, tiny_groups
):
    left_df = create_df([(0,), (1,), (4,), (None,)], "key bigint")
    right_df = skewed(spark)
    joined_df = fan_out_join(left_df, right_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        left_df.join(right_df, "key", "left")
    )
