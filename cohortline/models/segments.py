"""Cluster members into engagement segments with k-means on listening frequency, duration and recency.

k-means needs several initialisations to avoid a poor local optimum, and each takes many passes over the
data. The initialisations therefore run on a weighted grid of members, built in a single pass, and only
the best result is refined on the full dataset.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import literal
from cohortline.functions.dates import day_literal
from cohortline.operators.listening import daily_listening
from cohortline.session import checkpoint_dataframe

HABIT_FEATURES = ("active_days", "secs_per_day", "idle_days")

NUM_INITIALIZATIONS = 12

# k-means has converged once every centroid moves less than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005

_SCALED_FEATURES = [f"{feature}_score" for feature in HABIT_FEATURES]

# Cells widen with distance from the mean, so even a trillion members span only 120 cells per axis.
# The finer grids are fallbacks for members so similar that they occupy fewer cells than there are segments.
_CELL_WIDTHS = [0.25 / 32**level for level in range(9)]


def listening_habits(listening_log_df: DataFrame) -> DataFrame:
    """Compute each member's active days, mean listening seconds per active day, and days since last activity."""
    members_df = checkpoint_dataframe(
        daily_listening(listening_log_df)
        .groupBy("msno")
        .agg(
            F.count("*").alias("active_days"),
            F.avg("listened_secs").alias("secs_per_day"),
            F.max("day").alias("last_day"),
        )
    )
    as_of_date = day_literal(members_df.agg(F.max("last_day")).first()[0])
    return members_df.withColumn("idle_days", F.datediff(as_of_date, "last_day")).drop(
        "last_day"
    )


def _standardise_features(habits_df: DataFrame) -> DataFrame:
    """Add the z-score of each log-transformed feature, so that neither scale nor outliers dominate."""
    log_features = [F.log1p(name) for name in HABIT_FEATURES]
    moments = habits_df.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    z_scores = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, moments)
    ]
    return habits_df.withColumns(dict(zip(_SCALED_FEATURES, z_scores)))


def _collect_group_means(features_df: DataFrame, *group_cols: Column) -> np.ndarray:
    """Collect one row per group, in deterministic order: the feature means followed by the member count."""
    rows = (
        features_df.groupBy(*group_cols)
        .agg(*map(F.avg, _SCALED_FEATURES), F.count("*"))
        .collect()
    )
    return np.array(sorted(row[len(group_cols) :] for row in rows))


def _aggregate_to_grid(features_df: DataFrame, num_segments: int) -> np.ndarray:
    for width in _CELL_WIDTHS:
        cells = _collect_group_means(
            features_df,
            *[F.floor(F.asinh(feature) / width) for feature in _SCALED_FEATURES],
        )
        if not 0 < len(cells) < num_segments:
            break
    return cells


def _initialise_centroids(cells: np.ndarray, num_segments: int) -> np.ndarray:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest inertia."""
    points, weights = cells[:, :-1], cells[:, -1]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < num_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        return _run_lloyd_iterations(centroids, compute_cluster_means)

    def compute_cluster_means(centroids: np.ndarray) -> np.ndarray:
        assignments = squared_distances(centroids).argmin(axis=1)
        return np.array(
            [
                np.average(
                    points[assignments == cluster], 0, weights[assignments == cluster]
                )
                for cluster in np.unique(assignments)
            ]
        )

    return min(
        (run_kmeans() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _run_lloyd_iterations(
    centroids: np.ndarray, compute_cluster_means: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, stopping early if an update would produce an empty cluster.

    Every iteration that moves a centroid lowers the sum of squared distances, so the loop terminates.
    """
    candidate = centroids
    while True:
        means = compute_cluster_means(candidate)
        if len(means) < len(candidate):
            break
        centroids, candidate = candidate, means
        if (
            np.linalg.norm(centroids[:, None] - means, axis=2).min(axis=0).max()
            < CONVERGENCE_TOLERANCE
        ):
            break
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid."""
    centroids_lit = literal(centroids.tolist(), "array<array<double>>")
    deltas = [
        [
            F.col(name) - centroids_lit[cluster][axis]
            for axis, name in enumerate(_SCALED_FEATURES)
        ]
        for cluster in range(len(centroids))
    ]
    squared_distances = F.array(
        *[sum(delta * delta for delta in centroid_deltas) for centroid_deltas in deltas]
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def segment_listeners(listening_log_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each member's listening habits and ``segment``, numbered in ascending order of active days."""
    habits_df = listening_habits(listening_log_df)
    features_df = _standardise_features(habits_df)
    cells = _aggregate_to_grid(features_df, num_segments)
    if len(cells) == 0:
        return habits_df.withColumn("segment", F.lit(0))
    centroids = _run_lloyd_iterations(
        _initialise_centroids(cells, num_segments),
        lambda candidate: _collect_group_means(
            features_df, _nearest_centroid(candidate)
        )[:, :-1],
    )
    return features_df.select(
        *habits_df.columns,
        _nearest_centroid(centroids[centroids[:, 0].argsort()]).alias("segment"),
    )
