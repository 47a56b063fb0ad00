"""Deterministic k-means: the result does not depend on row order, partitioning or a random seed."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.02


def fit_centroids(
    points_df: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Fit up to ``k`` centroids and return them in ascending order. ``features`` must be standardized (z-scores).

    Starts with one cluster and repeatedly splits the cluster with the largest squared error along any feature at that
    feature's mean until there are ``k`` (Su and Dy, 2007), then runs Lloyd's algorithm. Each iteration is one aggregate
    with a row per cluster. Sums use decimals because, unlike doubles, they give the same result in any order.
    """
    centroids = np.zeros((1, len(features)))
    for _ in range(_MAX_ITERATIONS):
        sizes, means, variances = _compute_cluster_stats(points_df, features, centroids)
        if len(means) < k and variances.any():
            cluster, axis = np.unravel_index(
                (sizes * variances).argmax(), variances.shape
            )
            offset = np.eye(len(features))[axis] * np.sqrt(variances[cluster, axis]) / 2
            means = np.vstack(
                [
                    np.delete(means, cluster, axis=0),
                    means[cluster] - offset,
                    means[cluster] + offset,
                ]
            )
        converged = (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() <= _CONVERGENCE_TOLERANCE
        )
        centroids = means
        if converged:
            break
    return sorted(centroids.tolist())


def nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the nearest centroid."""
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_cluster_stats(
    points_df: DataFrame, features: list[Column], centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sizes, means and variances of the non-empty clusters."""
    sums = (
        F.sum((feature**power).cast("decimal(28, 12)"))
        for power in (1, 2)
        for feature in features
    )
    rows = (
        points_df.groupBy(nearest_centroid(features, centroids.tolist()))
        .agg(F.count("*"), *sums)
        .collect()
    )
    stats = np.array(sorted(rows), float)
    means, mean_squares = np.hsplit(stats[:, 2:] / stats[:, 1:2], 2)
    return stats[:, 1:2], means, np.maximum(mean_squares - means**2, 0).round(8)
