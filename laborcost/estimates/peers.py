"""Cluster branches by work pattern so that each branch's cost per hour can be benchmarked against its peers."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborcost.functions.months import is_weekend
from laborcost.operators.hours import filter_branch_employees, get_eligible_timesheets
from laborcost.sources.folders import materialize
from laborcost.sources.inputs import read_stored

log = logging.getLogger(__name__)

_FEATURES = ("length", "weekends", "size")

# Fixed-point units per standard deviation. Integer features make the sums independent of row order.
_FIXED_POINT_SCALE = 1 << 20

# Grid for centroid initialisation: cell size in fixed-point units, and radius in cells from the mean.
_CELL_UNITS = _FIXED_POINT_SCALE // 8
_GRID_RADIUS = 32
_NUM_RESTARTS = 10
_GRID_ITERATIONS = 50


def build_branch_profiles(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Compute each branch's mean shift length, weekend share and employee count from its eligible timesheets."""
    per_employee = (
        get_eligible_timesheets(filter_branch_employees(employees), timesheets)
        .groupBy("branch_id", "employee_id")
        .agg(
            F.count("*").alias("sheets"),
            F.sum("minutes").alias("minutes"),
            F.count_if(is_weekend("work_date")).alias("weekend_sheets"),
        )
    )
    return per_employee.groupBy("branch_id").agg(
        (F.sum("minutes") / F.sum("sheets")).alias("mean_minutes"),
        (F.sum("weekend_sheets") / F.sum("sheets")).alias("weekend_share"),
        F.count("*").alias("employee_count"),
    )


def branch_peer_groups(
    employees: DataFrame, timesheets: DataFrame, groups: int = 5, max_passes: int = 100
) -> DataFrame:
    """Return each branch's profile and `peer_group`, using k-means on standardised features with log-scaled size.

    Each iteration is an exact aggregation over all branches, and clusters are numbered in centroid order, so the result
    is independent of input ordering and partitioning. Logs a warning if the clusters have not converged after
    `max_passes` iterations.
    """
    profiles = materialize(build_branch_profiles(employees, timesheets))
    points = _add_standardised_features(profiles)
    centroids = _init_centroids(points, groups)
    if not len(centroids):
        return profiles.withColumn("peer_group", F.lit(0))
    for _ in range(max_passes):
        centroids, prev_centroids = (
            _compute_centroids(points, _nearest_centroid(centroids))[0],
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    else:
        log.warning("the peer groups have not settled after %d passes", max_passes)
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).alias("peer_group")
    )


def run_branch_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the branches in the stored tables into five peer groups."""
    return branch_peer_groups(*read_stored(spark, data_dir))


def _add_standardised_features(profiles: DataFrame) -> DataFrame:
    """Add the standardised `_FEATURES`, setting zero-variance features to 0. Decimals keep the sums exact."""
    values = [F.col("mean_minutes"), F.col("weekend_share"), F.log("employee_count")]
    values = [value.cast("decimal(12, 7)") for value in values]
    count, *sums = profiles.agg(
        F.count("*"), *[F.struct(F.sum(v), F.sum(v * v)) for v in values]
    ).first()
    features = {}
    for name, value, (total, sum_squares) in zip(_FEATURES, values, sums):
        stddev = (
            float(max(sum_squares / count - (total / count) ** 2, 0)) ** 0.5
            if count
            else 0
        )
        features[name] = (
            (value - float(total / count)) / stddev * _FIXED_POINT_SCALE
            if stddev
            else F.lit(0)
        ).cast("long")
    return profiles.withColumns(features)


def _compute_centroids(
    points: DataFrame, *group_cols: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of each group of points, sorted by centroid."""
    groups = points.groupBy(*group_cols).agg(
        F.array(*map(F.sum, _FEATURES), F.count("*")).alias("sums")
    )
    sums = groups.select("sums").collect()
    sorted_rows = sorted(
        [*(total / size for total in totals), size] for ((*totals, size),) in sums
    )
    stats = np.array(sorted_rows).reshape(-1, len(_FEATURES) + 1)
    return stats[:, :-1], stats[:, -1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    squared_distances = F.array(
        *[
            sum((F.col(name) - coord) ** 2 for name, coord in zip(_FEATURES, centroid))
            for centroid in centroids.tolist()
        ]
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _init_centroids(points: DataFrame, groups: int) -> np.ndarray:
    """Return initial centroids from the best of several k-means++ fits on at most 65**3 grid cells."""
    cells = [
        F.greatest(
            F.least(F.floor(F.col(name) / _CELL_UNITS), F.lit(_GRID_RADIUS)),
            F.lit(-_GRID_RADIUS),
        )
        for name in _FEATURES
    ]
    means, sizes = _compute_centroids(points, *cells)
    if len(means) <= groups:
        return means

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(means[:, None] - centroids).sum(axis=2)

    def fit(rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = means[:0], sizes
        while len(centroids) < groups:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = sizes * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    np.average(means[labels == n], 0, sizes[labels == n])
                    for n in np.unique(labels)
                ]
            )
        return centroids

    fits = [fit(np.random.default_rng(seed)) for seed in range(_NUM_RESTARTS)]
    return min(
        fits, key=lambda centroids: sizes @ squared_distances(centroids).min(axis=1)
    )
