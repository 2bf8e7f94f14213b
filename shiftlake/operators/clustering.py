"""Deterministic k-means clustering, independent of input partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centres are initialized from a histogram of all points, on a grid of roughly _GRID_CELLS cells.
# Bins are uniform in asinh space within +/- _GRID_EXTENT, and the outermost bins are unbounded.
_GRID_CELLS = 2**15
_GRID_EXTENT = 4.0
_NUM_INITS = 16
_ITERATIONS_PER_INIT = 50
# Stop iterating over the full dataset once at most this fraction of points would change cluster.
_CONVERGENCE_THRESHOLD = 0.002
# Means are rounded because their last digits depend on floating-point summation order.
_DECIMALS = 9


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    distances = F.array(*(_squared_distance(features, centre) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Fit ``k`` clusters to standardized points and return their centres in ascending order.

    No cluster is empty if there are at least ``k`` distinct points. Each iteration runs one
    aggregation over ``points``, so it should be materialized.
    """
    centres = _initialize_centres(points, features, k)
    previous = None
    while centres.size:
        clusters = _compute_cluster_stats(points, features, centres, previous)
        farthest = max(cluster.farthest for cluster in clusters)
        means = np.round([cluster.mean for cluster in clusters], _DECIMALS)
        if len(clusters) < k and farthest.distance > 10.0**-_DECIMALS:
            centres = np.vstack([means, farthest.point])
            previous = None
            continue
        if previous is not None:
            moved, size = (
                sum(cluster[name] for cluster in clusters) for name in ("moved", "size")
            )
            if moved <= _CONVERGENCE_THRESHOLD * size:
                # If points were reassigned, only the previous centres are known to have converged.
                return np.array(sorted((previous if moved else means).tolist()))
        centres, previous = means, centres[[cluster.number for cluster in clusters]]
    return centres


def _squared_distance(features: Sequence[str], centre: np.ndarray) -> Column:
    deltas = [F.col(name) - float(value) for name, value in zip(features, centre)]
    return sum(delta * delta for delta in deltas)


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    previous: np.ndarray | None,
) -> list:
    """Return the size, mean, farthest point and reassignment count of each non-empty cluster."""
    distance = F.array_min(
        F.array(*(_squared_distance(features, centre) for centre in centres))
    )
    farthest = F.struct(distance.alias("distance"), F.array(*features).alias("point"))
    previous_label = (
        F.col("number") if previous is None else nearest_centre(features, previous)
    )
    clusters = (
        points.withColumn("number", nearest_centre(features, centres))
        .groupBy("number")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.max(farthest).alias("farthest"),
            F.count_if(previous_label != F.col("number")).alias("moved"),
        )
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.number)


def _initialize_centres(
    points: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Pick the best of several k-means++ runs on a histogram, avoiding most full data scans."""
    num_bins = max(1, round(_GRID_CELLS ** (1 / len(features)) - 0.25))

    def bin_feature(name: str) -> Column:
        bin_index = F.floor((F.asinh(name) / _GRID_EXTENT + 1) * num_bins / 2)
        return F.greatest(F.lit(0), F.least(bin_index, F.lit(num_bins - 1))).alias(
            f"cell_{name}"
        )

    histogram = (
        points.groupBy(*map(bin_feature, features))
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in features),
        )
        .orderBy(F.desc("weight"), *(f"cell_{name}" for name in features))
        .select("weight", *features)
    )
    cells = np.round(histogram.collect(), _DECIMALS).reshape(-1, 1 + len(features))
    weights, cell_means = cells[:, 0], cells[:, 1:]
    if len(cell_means) <= k:
        return cell_means
    rng = np.random.default_rng(0)
    runs = [
        _run_weighted_kmeans(cell_means, weights, k, rng) for _ in range(_NUM_INITS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    centres, scores = points[:0], weights
    for _ in range(k):
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=scores / scores.sum())]]
        )
        scores = weights * sq_distances(centres).min(axis=1)
    for _ in range(_ITERATIONS_PER_INIT):
        membership = (
            np.eye(len(centres))[sq_distances(centres).argmin(axis=1)]
            * weights[:, None]
        )
        membership = membership[:, membership.any(axis=0)]
        means = membership.T @ points / membership.sum(axis=0)[:, None]
        if np.array_equal(means, centres):
            break
        centres = means
    return float(weights @ sq_distances(centres).min(axis=1)), centres
