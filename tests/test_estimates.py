"""Test approximate and ML jobs against exact counts, brute-force baselines and held-out labels."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.defaults import TRAINING_END
from martflow.functions.times import time_literal
from martflow.operators.clustering import assign_clusters
from martflow.plans.insights import builds, jobs
from martflow.plans.quality.jobs import approx_column_profile
from martflow.plans.reports.jobs import approx_model_time_percentiles
from martflow.sources.catalog import HOOK_CALLS, ORDERS, RUN_RESULTS
from tests.support import (
    add_source_file,
    at,
    row_multiset,
    create_df,
    run_duckdb_sql,
    arrow_to_tuples,
)


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, exact):
    return abs(estimate - exact) <= 0.03 * exact


def test_active_customers_are_close_to_exact_counts(spark, data_dir):
    exact_sql = """SELECT coalesce(strftime(order_date, '%Y-%m'), 'all'), count(*),
            count(DISTINCT user_id), count(DISTINCT id)
        FROM raw_orders WHERE order_date IS NOT NULL
        GROUP BY ROLLUP (strftime(order_date, '%Y-%m'))"""
    estimates = sorted(jobs.approx_active_customers(spark, data_dir).collect())
    for actual, expected in zip(
        estimates,
        sorted(arrow_to_tuples(run_duckdb_sql(exact_sql, data_dir))),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_near, actual[2:], expected[2:])
        )


def test_column_profiles_are_close_to_exact_counts(spark, data_dir):
    profiles = approx_column_profile(spark, data_dir).collect()
    assert len(profiles) == 15
    for table, column, *counts, approx_distinct in profiles:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((*exact_counts, exact_distinct),) = arrow_to_tuples(
            run_duckdb_sql(sql, data_dir)
        )
        assert counts == exact_counts and is_near(approx_distinct, exact_distinct)


def test_approx_percentiles_are_within_rank_error_tolerance(spark, large_sample_dir):
    sql = """SELECT execution_type_name, list(processing_time_sec ORDER BY processing_time_sec)
        FROM execution_log WHERE record_type = 'MODEL' AND execution_status_name = 'SUCCESS'
            AND processing_time_sec IS NOT NULL GROUP BY ALL"""
    durations_by_type = dict(arrow_to_tuples(run_duckdb_sql(sql, large_sample_dir)))
    report = approx_model_time_percentiles(spark, large_sample_dir).collect()
    assert len(report) == len(durations_by_type)
    for execution_type, count, *estimates, max_duration in report:
        durations = durations_by_type[execution_type]
        assert (count, max_duration) == (len(durations), durations[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(members.var(axis=0).sum() * len(members) for members in clusters)


def find_best_inertia(points, n_init=8):
    rng = np.random.default_rng(1)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


def test_segments_have_low_inertia_and_do_not_depend_on_partitioning(
    spark, large_sample_dir, configure
):
    segments = arrow_to_tuples(
        jobs.customer_segments(spark, large_sample_dir).toArrow()
    )
    profiles_sql = """SELECT user_id, count(DISTINCT id), DATE '2026-01-01' - max(order_date),
            DATE '2026-01-01' - min(order_date)
        FROM raw_orders WHERE year(order_date) = 2025 AND id + user_id IS NOT NULL GROUP BY ALL"""
    assert row_multiset(row[:4] for row in segments) == row_multiset(
        arrow_to_tuples(run_duckdb_sql(profiles_sql, large_sample_dir))
    )

    assignments = np.array(segments, dtype=float)
    points = np.column_stack([np.log(assignments[:, 1]), assignments[:, 2:4]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments[:, 4]) == set(range(5))
    assert compute_inertia(points, assignments[:, 4]) <= 1.02 * find_best_inertia(
        points
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert row_multiset(
        arrow_to_tuples(jobs.customer_segments(spark, large_sample_dir).toArrow())
    ) == row_multiset(segments)


@pytest.mark.parametrize(
    ("days", "together"),
    [
        ([], []),
        ([5, 5], [{0, 1}]),
        ([0, 1, 100, 103, 200, 300], [{0, 1}, {2}, {3}, {4}, {5}]),
    ],
)
def test_segments_are_optimal_for_small_inputs(spark, tmp_path, days, together):
    orders = [
        (i, i, date(2025, 1, 1) + timedelta(day), None, at(0))
        for i, day in enumerate(days)
    ]
    add_source_file(tmp_path, ORDERS, orders)
    segments_df = jobs.customer_segments(spark, str(tmp_path))
    members = segments_df.groupBy("segment").agg(F.collect_set("customer_id")).collect()
    assert sorted((set(ids) for _, ids in members), key=min) == together


def test_clustering_splits_low_variance_blobs(spark):
    rng = np.random.default_rng(0)
    blobs = np.vstack([rng.normal(centre, 0.01, (1500, 2)) for centre in (0, 5)])
    df = create_df(blobs.tolist(), "x double, y double").repartition(3)
    assignments = np.array(
        assign_clusters(df, [df.x, df.y, F.log(F.lit(3))], 5, "label").collect()
    )
    points = assignments[:, :2] / assignments[:, :2].std(axis=0)
    assert compute_inertia(points, assignments[:, 2]) <= 1.02 * find_best_inertia(
        points
    )


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return concordant_pairs / (num_positives * (~labels).sum())


def test_failure_risk_beats_historical_rate_baseline_on_held_out_auc(
    spark, large_sample_dir
):
    source_dfs = (
        source.read(spark, large_sample_dir) for source in (HOOK_CALLS, RUN_RESULTS)
    )
    attempts_pdf = builds.get_build_attempts(*source_dfs).toArrow().to_pandas()
    train_pdf = attempts_pdf[attempts_pdf.called_at < TRAINING_END]
    risks_df = jobs.predict_model_failure(spark, large_sample_dir)
    scored_pdf = risks_df.toArrow().to_pandas().merge(attempts_pdf)
    assert len(scored_pdf) == len(attempts_pdf) - len(train_pdf)

    failure_rate_by_node = train_pdf.groupby("node_id").failed.mean()
    baseline_rates = scored_pdf.node_id.map(failure_rate_by_node).fillna(
        train_pdf.failed.mean()
    )
    assert compute_roc_auc(scored_pdf.risk, scored_pdf.failed) > compute_roc_auc(
        baseline_rates, scored_pdf.failed
    )
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.failed.mean(), rel=0.3)


@pytest.mark.parametrize(
    "training_end", [at(0), TRAINING_END], ids=["no history", "history"]
)
def test_failure_risk_has_no_target_leakage(spark, mixed_dir, training_end):
    source_dfs = (source.read(spark, mixed_dir) for source in (HOOK_CALLS, RUN_RESULTS))
    attempts_df = builds.get_build_attempts(*source_dfs)
    is_held_out = F.col("called_at") >= time_literal(training_end)
    flipped_labels_df = attempts_df.withColumn("failed", F.col("failed") != is_held_out)
    risks = row_multiset(
        builds.predict_failure_risk(attempts_df, training_end).drop("failed")
    )
    assert risks and all(0 < risk < 1 for _, _, risk in risks)
    assert (
        row_multiset(
            builds.predict_failure_risk(flipped_labels_df, training_end).drop("failed")
        )
        == risks
    )


# Synthetic error messages, keyed by their expected normalized cause.
MESSAGES = {
    "Table <value> can't be read": [
        "Table 'A.b.c' can't be read",
        "Table \"größe\" can't be read\r\n  ↳ step 1 of 'x' failed\r\n  ↳ step 2 of 'x' failed",
        "Table «t» can't be read\n\tat some.Class.method(Class.java:12)\n\t... 3 more",
    ],
    "Table <value> can't be written": ["Table 'A.b.c' can't be written"],
    "Waited <n> s for <name>": [
        "Waited 5 s for DB.marts.orders",
        "Waited 1,200.5 s for stg_a",
    ],
    "Build stopped E<n>: disk full at <path>": [
        "Build stopped\n  E41: disk full at D:\\spill\\a",
        "Build stopped\n" + "  ↳ retrying\n" * 2000 + "  E42: disk full at /mnt/b",
    ],
    "Build stopped E<n>: no memory": ["Build stopped\n  E41: no memory"],
    "Unknown error": [None, "", " "],
}


def test_errors_are_grouped_by_normalized_message(spark, tmp_path):
    messages = [message for group in MESSAGES.values() for message in group]
    results = [
        (f"run{i}", 1, "m", "error", message, 0.0) for i, message in enumerate(messages)
    ]
    add_source_file(
        tmp_path,
        RUN_RESULTS,
        [*results, results[0], ("r", 1, "m", "success", "built", 0.0)],
    )
    causes_df = jobs.group_errors_by_cause(spark, str(tmp_path))
    assert row_multiset(
        causes_df.select("cause", "error_count", "run_count", "model_count")
    ) == row_multiset(
        (cause, len(group), len(group), 1) for cause, group in MESSAGES.items()
    )
