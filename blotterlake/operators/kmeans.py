"""Weighted k-means on a group's bounded-size summary, run inside a task for jobs that fit a model per group."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANDOM_INITS = 3


def fit_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` centres with the lowest squared error across several initialisations.

    One initialisation uses ``k`` equal-weight quantile bins, so the result is never worse than that
    baseline. The others use k-means++ with a fixed seed. The result does not depend on input order.
    If there are at most ``k`` distinct points, those points are returned.
    """
    points, inverse = np.unique(points, axis=0, return_inverse=True)
    if len(points) <= k:
        return points
    weights = np.bincount(inverse.ravel(), weights)
    origin = np.average(points, axis=0, weights=weights)
    points = points - origin

    rng = np.random.default_rng(0)
    inits = [_init_quantile_centres(points, weights, k)]
    inits += [
        _init_random_centres(points, weights, k, rng) for _ in range(_RANDOM_INITS)
    ]
    _, centres = min(
        (_run_lloyd(points, weights, init) for init in inits), key=lambda fit: fit[0]
    )
    return centres + origin


def _init_quantile_centres(
    sorted_points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    def running_sum(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    bin_edges = np.linspace(0, weights.sum(), k + 1)
    sums_at_edges = (
        np.interp(bin_edges, running_sum(weights), running_sum(coords * weights))
        for coords in sorted_points.T
    )
    return np.column_stack(
        [np.diff(sums) / np.diff(bin_edges) for sums in sums_at_edges]
    )


def _init_random_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, min_sq_distances = [], None
    for _ in range(k):
        cumulative_weights = np.cumsum(
            weights if min_sq_distances is None else weights * min_sq_distances
        )
        centres.append(
            points[
                np.searchsorted(
                    cumulative_weights, rng.random() * cumulative_weights[-1]
                )
            ]
        )
        sq_distances = np.square(points - centres[-1]).sum(axis=1)
        min_sq_distances = (
            sq_distances
            if min_sq_distances is None
            else np.minimum(min_sq_distances, sq_distances)
        )
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence. The returned error omits the points' constant sum of squares."""
    weighted_coords = points.T * weights
    best = (np.inf, centres)
    while True:
        labels = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(
            axis=1
        )
        _refill_empty_clusters(points, centres, labels)
        cluster_weights = np.bincount(labels, weights)
        centres = np.column_stack(
            [
                np.bincount(labels, coords) / cluster_weights
                for coords in weighted_coords
            ]
        )
        error = -cluster_weights @ np.square(centres).sum(axis=1)
        if error >= best[0]:
            return best
        best = (error, centres)


def _refill_empty_clusters(
    points: np.ndarray, centres: np.ndarray, labels: np.ndarray
) -> None:
    """Fill each empty cluster with the point farthest from its assigned centre, skipping singleton clusters."""
    while not (sizes := np.bincount(labels, minlength=len(centres))).all():
        sq_distances = np.square(points - centres[labels]).sum(axis=1)
        labels[np.where(sizes[labels] > 1, sq_distances, -1).argmax()] = sizes.argmin()
