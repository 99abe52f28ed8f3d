"""Tests for timestamp, currency and JSON column expressions."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martflow.functions import payloads, times
from martflow.functions.money import cents_to_dollars
from tests.support import at, create_df


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def evaluate_on_texts(texts, column):
    df = create_df([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column).collect()]


def test_seconds_between_counts_boundaries_and_micros_between_is_exact(spark):
    start = times.time_literal(at(0.9))
    end = times.time_literal(at(1.1))
    assert evaluate(
        spark,
        times.seconds_between(start, end),
        times.seconds_between(end, start),
        times.micros_between(start, end),
    ) == (1, -1, 200_000)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    schema = "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz"
    df = create_df([(at(1800.9999), at(-1), at(7200.5))], schema)
    assert df.select(*map(times.millis_text, "abc")).first() == (
        "2025-03-09 02:30:00.999",
        "2025-03-09 01:59:59.000",
        "2025-03-09 04:00:00.500",
    )
    elapsed = times.seconds_between(df.b, df.c)
    assert df.select(times.hour_start(df.a), elapsed).first() == (at(0), 7201)


def test_time_literal_converts_aware_datetime_to_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, times.time_literal(noon)) == (datetime(2025, 1, 1, 10),)


def test_cents_to_dollars_returns_decimal_or_null_on_overflow(spark):
    assert evaluate(
        spark,
        F.expr(cents_to_dollars("1999")),
        F.expr(cents_to_dollars("-1250", scale=0)),
        F.expr(cents_to_dollars(str(10**16 - 1))),
        F.expr(cents_to_dollars(str(10**16))),
    ) == (Decimal("19.99"), Decimal(-13), Decimal("99999999999999.99"), None)


def test_inspect_json_classifies_shapes_using_strict_parsing(spark):
    # The malformed inputs are synthetic.
    expected_shapes = {
        None: "missing",
        " \n{ }\t": "object",
        '{"a": 1, "a": 2}': "object",
        "[]": "array",
        "null": "json_null",
        '"null"': "scalar",
        **dict.fromkeys(
            ["", " ", "{", "{}{}", "{} x", "1,2", '1,"a":2', "{}]", "[1,]"], "invalid"
        ),
        **dict.fromkeys(["{'a': 1}", "NaN", "01", '"a\nb"', "﻿{}"], "invalid"),
        '{"a":4}],"x":[1': "invalid",
        '{"a":4}},"x":{"y":1': "invalid",
        '{"a":4},"x":null}} ': "invalid",
        '{"k":1,"k":2,"a":"many"}': "object",
        '[{"k":1,"k":2}]': "array",
    }
    shape = payloads.inspect_json("text", "struct<a:bigint>")["shape"]
    assert (
        dict(zip(expected_shapes, evaluate_on_texts(expected_shapes, shape)))
        == expected_shapes
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    text = '{"items": [{"n": "x", "s": "kept"}, 3, {"N": 1}, {"n": "12"}]}'
    (items,) = evaluate_on_texts(
        [text],
        payloads.parse_json_column(
            "text", "array<struct<n:bigint, s:string>>", "items"
        ),
    )
    assert items == [(None, "kept"), None, (None, None), (12, None)]


def test_duplicate_keys_keep_last_value_with_or_without_type_mismatch(spark):
    texts = [
        '{"a":{"n":1}, "b":null, "a":{"n":2, "n":3}}',
        '{"a":1, "b":[], "a":{"n":3}}',
    ]
    entries = F.map_entries(
        payloads.parse_json_column("text", "map<string, struct<n:bigint>>")
    )
    for actual in evaluate_on_texts(texts, entries):
        assert sorted(actual) == [("a", (3,)), ("b", None)]


def test_lossy_casts_return_null(spark):
    cases = {
        "bigint": {
            "2": 2,
            '"2"': 2,
            "2.0": 2,
            "1e1": 10,
            "2.7": None,
            "true": None,
            "1e30": None,
        },
        "double": {"2": 2.0, '"2.5"': 2.5, "true": None, '"NaN"': None, "[1]": None},
        "boolean": {"true": True, "false": False, "1": None, '"yes"': None},
        "timestamp_ntz": {
            '"2025-03-09 02:00:01.250"': at(1.25),
            '"2025"': None,
            "2025": None,
        },
    }
    for data_type, expected in cases.items():
        assert evaluate_on_texts(
            expected, payloads.parse_json_column("text", data_type)
        ) == list(expected.values())


def test_add_json_members_extends_object_without_parsing(spark):
    base_json = payloads.json_object(a=F.lit('é}"'), dropped=F.lit(None).cast("int"))
    extended_json = payloads.add_json_members(
        "start", events=F.lit('["]", null]'), absent=F.lit(None)
    )
    (text,) = (
        spark.range(1).withColumn("start", base_json).select(extended_json).first()
    )
    assert json.loads(text) == {"a": 'é}"', "events": ["]", None]}


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.text('a"\\é]}', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=8,
)
# Synthetic JSON documents, some deliberately truncated or given trailing characters.
DAMAGED_JSON = st.builds(
    lambda value, text_slice, suffix: json.dumps(value)[text_slice] + suffix,
    JSON_VALUES,
    st.sampled_from(
        [slice(None), slice(None), slice(1, None), slice(-1), slice(-3), slice(7)]
    ),
    st.sampled_from(["", "", " ", "}", "]", ",1"]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(DAMAGED_JSON, min_size=40, max_size=40))
def test_json_validation_matches_stdlib_parser(spark, texts):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    shape = payloads.inspect_json("text", "struct<a:array<struct<b:bigint>>>")["shape"]
    assert evaluate_on_texts(texts, shape != "invalid") == [
        is_valid(text) for text in texts
    ]
