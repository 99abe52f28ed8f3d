"""Deterministic k-means for a small number of numeric features.

MLlib's k-means uses a single initialization that depends on partitioning, so it can converge to a
poor local optimum and may not be reproducible. This module runs several initializations (starts) in
parallel over all distinct feature vectors, sharing one aggregation per iteration. Only the
centroids are collected to the driver.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint

logger = logging.getLogger(__name__)

# A start converges when its inertia (sum of squared distances) drops by less than this fraction.
_TOLERANCE = 1e-3
# Features are stored as integers so that sums do not depend on row order.
_UNITS_PER_DEVIATION = 1_000_000

# Centroids keyed by start index.
_CentroidsByStart = Mapping[int, Sequence[Sequence[float]]]


def assign_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    output_col: str,
    num_starts: int = 12,
    max_iter: int = 100,
) -> DataFrame:
    """Cluster on standardized ``features`` and add the label (0 to ``k - 1``) as ``output_col``.

    Uses the best of ``num_starts`` k-means++ runs, and logs a warning if any have not converged
    after ``max_iter``. ``df`` is read three times, so it should be cheap or checkpointed.
    """
    row_count, *moments = df.agg(
        F.count("*"),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features),
    ).first()
    if not row_count:
        return df.withColumn(output_col, F.lit(0))
    scaled = (
        _standardize(feature, *moment) for feature, moment in zip(features, moments)
    )
    vectors_df = df.withColumn("_point", F.array(*scaled))
    points = checkpoint(vectors_df.groupBy("_point").agg(F.count("*").alias("weight")))
    centroids = _fit_centroids(
        points, _init_centroids(points, k, num_starts, len(features)), max_iter
    )
    with_centroids = vectors_df.withColumn(
        "_centres", _literal(centroids, "array<array<double>>")
    )
    labeled_df = _with_nearest_centroid(with_centroids, k, len(features)).withColumn(
        output_col, F.col("_nearest")
    )
    return labeled_df.select(*df.columns, output_col)


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    # Round the moments, since their last digits depend on the merge order of partial sums.
    mean, stddev = (float(f"{moment:.9g}") for moment in (mean, stddev))
    is_constant = stddev <= 1e-9 * abs(mean)
    scale = 0.0 if is_constant else _UNITS_PER_DEVIATION / stddev
    return ((feature - mean) * scale).cast("bigint")


def _init_centroids(
    points: DataFrame, k: int, num_starts: int, num_dims: int
) -> _CentroidsByStart:
    """Seed k-means++ by hash-based sampling, proportional to weight times squared distance."""
    centroids = {start: [] for start in range(num_starts)}
    for centroid_idx in range(k):
        distances_df = _with_nearest_centroid(
            _replicate_per_start(points, centroids), k, num_dims
        )
        uniform = f"(pmod(xxhash64(start, {centroid_idx}, _point), {1 << 52}) + 1) / {1 << 52}"
        sample_key = f"-ln({uniform}) / (weight * coalesce(_distance, 1))"
        candidates = distances_df.filter("_distance IS DISTINCT FROM 0").withColumn(
            "at", F.expr(sample_key)
        )
        sampled_coords = (
            F.min_by(F.col("_point")[dim], "at") for dim in range(num_dims)
        )
        for start, *centroid in (
            candidates.groupBy("start").agg(*sampled_coords).collect()
        ):
            centroids[start].append(centroid)
    return centroids


def _fit_centroids(
    points: DataFrame, active: _CentroidsByStart, max_iter: int
) -> Sequence[Sequence[float]]:
    """Run Lloyd's algorithm for all starts and return the centroids with the lowest inertia."""
    k, num_dims = len(active[0]), len(active[0][0])
    means = ", ".join(
        f"sum(weight * _point[{dim}]) / sum(weight)" for dim in range(num_dims)
    )
    squared_norm = " + ".join(f"pow(_point[{dim}], 2)" for dim in range(num_dims))
    (sum_squares,) = points.selectExpr(
        f"double(sum(cast(weight * ({squared_norm}) AS decimal(38))))"
    ).head()
    centroids, inertia = dict(active), dict.fromkeys(active, float("inf"))
    for _ in range(max_iter):
        clusters = _with_nearest_centroid(
            _replicate_per_start(points, active), k, num_dims
        ).groupBy("start", "_nearest")
        cluster_stats = clusters.agg(F.expr(f"array({means})"), F.sum("weight"))
        # Inertia is the total sum of squares minus the weighted sum of squares of the means.
        updated, new_inertia = defaultdict(list), dict.fromkeys(active, sum_squares)
        for start, _, mean, size in sorted(cluster_stats.collect()):
            updated[start].append(mean)
            new_inertia[start] = max(
                0.0, new_inertia[start] - size * sum(x * x for x in mean)
            )
        active = {
            s: updated[s]
            for s in updated
            if new_inertia[s] < (1 - _TOLERANCE) * inertia[s]
        }
        centroids, inertia = centroids | updated, inertia | new_inertia
        if not active:
            break
    else:
        logger.warning(
            "%d k-means starts did not converge in %d steps", len(active), max_iter
        )
    return centroids[min(inertia, key=inertia.get)]


def _replicate_per_start(points: DataFrame, starts: _CentroidsByStart) -> DataFrame:
    """Replicate each point once per ``start`` and attach that start's ``_centres``."""
    records = [
        {"start": start, "_centres": centroids} for start, centroids in starts.items()
    ]
    entries = _literal(
        records, "array<struct<start:int, _centres:array<array<double>>>>"
    )
    return points.select("*", F.inline(entries))


def _with_nearest_centroid(points: DataFrame, k: int, num_dims: int) -> DataFrame:
    """Add the index of the ``_nearest`` of up to ``k`` centroids and its squared ``_distance``."""
    distances = ", ".join(
        " + ".join(
            f"pow(_point[{dim}] - get(_centres, {i})[{dim}], 2)"
            for dim in range(num_dims)
        )
        for i in range(k)
    )
    return points.withColumn("_distances", F.expr(f"array({distances})")).selectExpr(
        "*",
        "array_min(_distances) AS _distance",
        "int(array_position(_distances, array_min(_distances)) - 1) AS _nearest",
    )


def _literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
