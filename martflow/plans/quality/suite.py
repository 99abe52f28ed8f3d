"""Data test definitions for models, and a runner that evaluates them in one query."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.rows import union_all
from martflow.plans.quality import checks
from martflow.plans.shop.staging import ORDER_STATUSES

logger = logging.getLogger(__name__)

ModelReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A data quality test on one column of a model.

    ``violations`` takes the model's DataFrame and a function that reads other models by name, and
    returns one row per failure. Pass any function with this signature to define a custom test.

    ``from_counts`` is an optional SQL aggregate that computes the same failure count from the
    column's value counts: one row per distinct ``value``, with its frequency in ``rows``. Tests on
    the same column that define it are evaluated in a single pass.
    """

    model: str
    name: str
    column: str
    violations: Callable[[DataFrame, ModelReader], DataFrame]
    from_counts: str | None = None


def not_null(model: str, column: str) -> DataTest:
    """Create a test that reports one failure per row where ``column`` is null."""

    def find_violations(df: DataFrame, _: ModelReader) -> DataFrame:
        return checks.find_null_rows(df, column)

    null_count_expr = "coalesce(sum(rows) FILTER (WHERE value IS NULL), 0)"
    return DataTest(model, "not_null", column, find_violations, null_count_expr)


def unique(model: str, column: str) -> DataTest:
    """Create a test that reports one failure per duplicated value."""

    def find_violations(df: DataFrame, _: ModelReader) -> DataFrame:
        return checks.find_duplicate_values(df, column)

    return DataTest(
        model, "unique", column, find_violations, "count(value) FILTER (WHERE rows > 1)"
    )


def accepted_values(model: str, column: str, values: Sequence[object]) -> DataTest:
    """Create a test that reports one failure per distinct value not in ``values``."""

    def find_violations(df: DataFrame, _: ModelReader) -> DataFrame:
        return checks.find_unaccepted_values(df, column, values)

    return DataTest(model, "accepted_values", column, find_violations)


def relationships(model: str, column: str, to: str, field: str) -> DataTest:
    """Create a referential integrity test against ``field`` of the parent model ``to``.

    Each orphaned row counts as one failure.
    """

    def find_violations(df: DataFrame, ref: ModelReader) -> DataFrame:
        return checks.orphans(df, column, ref(to), field)

    return DataTest(model, "relationships", column, find_violations)


def total_not_negative(model: str, column: str, per: str) -> DataTest:
    """Create a test that reports one failure per ``per`` group with a negative total."""

    def find_violations(df: DataFrame, _: ModelReader) -> DataFrame:
        return checks.find_negative_totals(df, column, per)

    return DataTest(model, "total_not_negative", column, find_violations)


SHOP_TESTS = (
    unique("stg_customers", "customer_id"),
    not_null("stg_customers", "customer_id"),
    unique("stg_orders", "order_id"),
    not_null("stg_orders", "order_id"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    relationships("stg_orders", "customer_id", to="stg_customers", field="customer_id"),
    total_not_negative("stg_payments", "amount", per="order_id"),
)


def run_tests(ref: ModelReader, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``status`` (pass, fail or error).

    The tests form a single query, so they run in parallel and each scans only the columns it needs.
    A test that is incompatible with its model's schema gets ``error`` and does not stop the others.
    """
    test_groups = defaultdict(list)
    for index, test in enumerate(tests):
        test_groups[(test.model, test.column) if test.from_counts else index].append(
            test
        )
    return union_all(_evaluate_tests(ref, group) for group in test_groups.values())


def all_passed(test_results: DataFrame) -> bool:
    """Return whether every test in the output of :func:`run_tests` passed."""
    return test_results.filter("status != 'pass'").isEmpty()


def _evaluate_tests(ref: ModelReader, tests: Sequence[DataTest]) -> DataFrame:
    """Evaluate a single test, or a group of tests that share one column's value counts."""
    first_test, df = tests[0], ref(tests[0].model)
    try:
        if len(tests) == 1:
            failure_counts = first_test.violations(df, ref).selectExpr(
                "array(count(*))"
            )
        else:
            value_counts = df.groupBy(first_test.column).count().toDF("value", "rows")
            failure_counts = value_counts.select(
                F.array(*(F.expr(test.from_counts) for test in tests))
            )
    except AnalysisException as error:
        logger.error(
            "A test of %s.%s cannot run: %s", first_test.model, first_test.column, error
        )
        failure_counts = df.sparkSession.sql(
            f"SELECT array_repeat(bigint(null), {len(tests)})"
        )
    status_expr = "CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END"
    return (
        failure_counts.toDF("counts")
        .selectExpr("posexplode(counts) AS (place, failures)")
        .select(
            F.lit(first_test.model).alias("model_name"),
            F.lit([test.name for test in tests])[F.col("place")].alias("test_name"),
            F.lit(first_test.column).alias("column_name"),
            "failures",
            F.expr(status_expr).alias("status"),
        )
    )
