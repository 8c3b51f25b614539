"""Deterministic k-means that is independent of partitioning and row order.

MLlib's k-means samples its initial centroids per partition, so repartitioning or reordering the
same table can change the clusters. This implementation initialises centroids from a coarse grid of
the points and computes the centroid means with exact decimal arithmetic.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.numbers import clip, stable_mean

Point = tuple[float, ...]

# The grid's extent in standard deviations on each side of the mean, and its maximum cell count.
_GRID_EXTENT = 3.0
_GRID_CELLS = 4096

_INIT_RUNS = 10
_INIT_ITERATIONS = 30

# Means have nine decimal places, so squared distances up to this value are treated as zero.
_ZERO_DISTANCE_TOLERANCE = 1e-16


class _Cluster(NamedTuple):
    size: int
    newcomers: int
    mean: Point


def with_clusters(
    df: DataFrame,
    output_col: str,
    feature_cols: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Add a zero-based cluster id by running k-means on the standardised, non-null features.

    Constant features are ignored. Lloyd's algorithm runs until no cluster is empty (given enough
    distinct points) and the fraction of rows that another iteration would reassign is at most
    `tolerance`. Each iteration scans `df`, so pass a stored or staged table.

    Raises:
        RuntimeError: k-means did not converge within `max_passes` iterations.
    """
    feature_exprs = _standardise_features(df, feature_cols)
    if not feature_exprs:
        return df.withColumn(output_col, F.lit(0))
    centroids = _initialise_centroids(df, feature_exprs, num_clusters)
    clusters = _assign_clusters(df, feature_exprs, centroids, centroids)
    for _ in range(max_passes):
        new_centroids = [cluster.mean for cluster in clusters]
        if len(new_centroids) < num_clusters:
            new_centroids += _find_farthest_point(df, feature_exprs, new_centroids)
        all_non_empty = len(clusters) == len(centroids) == len(new_centroids)
        clusters = _assign_clusters(df, feature_exprs, new_centroids, centroids)
        reassigned_ratio = sum(cluster.newcomers for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if all_non_empty and reassigned_ratio <= tolerance:
            return df.withColumn(
                output_col, F.expr(_nearest_centroid_sql(feature_exprs, centroids))
            )
        centroids = new_centroids
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes")


def _standardise_features(df: DataFrame, feature_cols: Sequence[str]) -> list[str]:
    """Return a z-score SQL expression for each non-constant feature."""
    stats_exprs = (
        f"struct(min({col}) < max({col}), avg({col}), stddev_pop({col}))"
        for col in feature_cols
    )
    stats = df.selectExpr(*stats_exprs).first()
    return [
        f"(({feature} - {mean:.9e}) / {stddev:.9e})"
        for feature, (has_variance, mean, stddev) in zip(feature_cols, stats)
        if has_variance
    ]


def _initialise_centroids(
    df: DataFrame, feature_exprs: list[str], num_clusters: int
) -> list[Point]:
    """Return the lowest-cost centroids from several k-means runs on grid cells weighted by row count."""
    bins_per_axis = int(_GRID_CELLS ** (1 / len(feature_exprs)))
    bin_exprs = (
        clip(
            F.floor((F.expr(expr) / _GRID_EXTENT + 1) * bins_per_axis / 2),
            0,
            bins_per_axis - 1,
        )
        for expr in feature_exprs
    )
    grid_df = df.groupBy(*bin_exprs).agg(
        F.count("*").alias("size"), _centroid_expr(feature_exprs).alias("mean")
    )
    cells = sorted(grid_df.select("mean", "size").collect())
    points, weights = (np.array(column, dtype=float) for column in zip(*cells))
    runs = (
        _fit_weighted_kmeans(points, weights, num_clusters, seed)
        for seed in range(_INIT_RUNS)
    )
    return min(runs)[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, list[Point]]:
    """Run weighted k-means with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = [], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_INIT_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        masks = (labels == label for label in np.unique(labels))
        centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks
        ]
    return weights @ squared_distances(centroids).min(axis=1), sorted(
        tuple(c.tolist()) for c in centroids
    )


def _assign_clusters(
    df: DataFrame,
    feature_exprs: list[str],
    centroids: list[Point],
    prev_centroids: list[Point],
) -> list[_Cluster]:
    """Assign rows to their nearest centroid in one scan and summarise each non-empty cluster."""
    assigned_df = df.withColumns(
        {
            "_cluster": F.expr(_nearest_centroid_sql(feature_exprs, centroids)),
            "_earlier": F.expr(_nearest_centroid_sql(feature_exprs, prev_centroids)),
        }
    )
    stats_df = assigned_df.groupBy("_cluster").agg(
        F.count("*"),
        F.expr("count_if(_cluster != _earlier)"),
        _centroid_expr(feature_exprs),
    )
    return [
        _Cluster(size, reassigned, tuple(mean))
        for _, size, reassigned, mean in sorted(stats_df.collect())
    ]


def _find_farthest_point(
    df: DataFrame, feature_exprs: list[str], centroids: list[Point]
) -> list[Point]:
    """Return the point farthest from its nearest centroid, or an empty list if all distances are zero."""
    distances_df = df.selectExpr(
        f"array_min({_squared_distances_sql(feature_exprs, centroids)}) AS distance",
        f"array({', '.join(feature_exprs)}) AS point",
    )
    farthest = (
        distances_df.filter(F.col("distance") > _ZERO_DISTANCE_TOLERANCE)
        .orderBy(F.desc("distance"), "point")
        .take(1)
    )
    return [tuple(row.point) for row in farthest]


def _centroid_expr(feature_exprs: list[str]) -> Column:
    return F.array(*(stable_mean(F.expr(expr)) for expr in feature_exprs))


def _squared_distances_sql(feature_exprs: list[str], centroids: list[Point]) -> str:
    """Build SQL for the array of squared distances from a row to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({expr} - {coordinate!r}D, 2)"
            for expr, coordinate in zip(feature_exprs, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid_sql(feature_exprs: list[str], centroids: list[Point]) -> str:
    distances_sql = _squared_distances_sql(feature_exprs, centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"
