"""Tests for mixing targets against hand-computed values, and sampling against a sequential pass."""

from collections import defaultdict
from fractions import Fraction

import pytest

from martflow.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    assert_unchanged_rows,
    documents,
)
from tests.support import row_multiset

SOURCE_SCHEMA = "source string"


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = {"Z": 10, "a": 100, "～": 400, "\U0001f9e9": 0, None: 490}
    docs = documents(
        [(1, "w " * size, source) for source, size in sizes.items()], SOURCE_SCHEMA
    )
    plan = plan_mix(docs, (5, 2, 1), budget=1.5, max_epochs=2)
    # Three sources are capped at 20, 200 and 0; the rest of the 1,500-word budget is split 1:2.
    expected = {"Z": 20, "a": 200, "～": 1280 / 3, "\U0001f9e9": 0, None: 2560 / 3}
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(expected)
    assert_native_plan(plan)


def test_skewed_source_is_sampled_systematically_across_range_partitions(
    spark, configure
):
    rows = [(i, "w " * (i + 1), "hot" if i % 4 else "cold") for i in range(400)]
    settings = {"weights": {"hot": 1, "cold": 1}, "budget": 0.7, "max_epochs": 2}
    baseline = group_by_source(plan_mix(documents(rows, SOURCE_SCHEMA), **settings))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned = group_by_source(
        plan_mix(documents(rows, SOURCE_SCHEMA).repartition(5), **settings)
    )

    for source, source_rows in repartitioned.items():
        assert row_multiset(source_rows) == row_multiset(baseline[source])
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 400
        )
        # A single sampling offset must account for the cumulative copy count at every document.
        rate = Fraction(source_rows[0].target) / source_rows[0].source_size
        cumulative_copies = 0
        residuals = [0]
        for rank, row in enumerate(
            sorted(source_rows, key=lambda row: row.size), start=1
        ):
            cumulative_copies += row.copies
            residuals.append(cumulative_copies - rank * rate)
        assert max(residuals) - min(residuals) < 1


def test_edge_case_rows_respect_source_weights_and_max_epochs(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    rows += [(7, "a repeated row", "unweighted"), (0, "", "void")]
    docs = documents(rows, SOURCE_SCHEMA)
    mixed = mix_sources(docs, {None: 1, "void": 9}, budget=100, max_epochs=2)
    assert row_multiset(assert_unchanged_rows(mixed, docs)) == row_multiset(
        2 * EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert mix_sources(documents([], SOURCE_SCHEMA), (1,)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents([], SOURCE_SCHEMA), (1, -1))
