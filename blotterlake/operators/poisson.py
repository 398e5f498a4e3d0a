"""Poisson regression on a single short series of counts, for use inside a task."""

import sys
from itertools import combinations

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-9
_MAX_NEWTON_STEPS = 200


def fit_poisson(
    features: np.ndarray, exposure: np.ndarray, counts: np.ndarray
) -> np.ndarray | None:
    """Return the maximum-likelihood intercept and slopes, or ``None`` if there is no unique finite maximum.

    Row ``i`` of ``features`` applies to ``exposure[i]`` periods, with a total count of ``counts[i]``.
    """
    centre = features.mean(axis=0)
    scale = np.ptp(features, axis=0)
    if not scale.all() or not counts.any():
        return None
    design = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    if _null_space(design).size or _has_separation(design, counts):
        return None

    def log_likelihood(beta: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return counts @ (design @ beta) - exposure @ np.exp(design @ beta)

    beta = np.zeros(design.shape[1])
    beta[0] = np.log(counts.sum() / exposure.sum())
    for _ in range(_MAX_NEWTON_STEPS):
        expected = exposure * np.exp(design @ beta)
        step = np.linalg.solve(
            (design.T * expected) @ design, design.T @ (counts - expected)
        )
        while np.abs(step).max() > 1e-3 and log_likelihood(
            beta + step
        ) < log_likelihood(beta):
            step /= 2
        beta += step
        if np.abs(step).max() < _TOLERANCE:
            break
    slopes = beta[1:] / scale
    return np.concatenate([[beta[0] - slopes @ centre], slopes])


def _null_space(matrix: np.ndarray) -> np.ndarray:
    padded = np.vstack([matrix, np.zeros((matrix.shape[1], matrix.shape[1]))])
    _, singular_values, vh = np.linalg.svd(padded, full_matrices=False)
    return vh[singular_values <= _TOLERANCE].T


def _has_separation(design: np.ndarray, counts: np.ndarray) -> bool:
    """Return whether some coefficient direction lowers the means of zero-count rows and changes no others.

    Such directions form a cone. A non-empty cone has an extreme ray, along which active constraints
    (rows whose mean is unchanged) fix all but one degree of freedom.
    """
    null_basis = _null_space(design[counts > 0])
    if not null_basis.size:
        return False
    constraints = design[counts == 0] @ null_basis
    for active_set in combinations(range(len(constraints)), null_basis.shape[1] - 1):
        change = constraints @ _null_space(constraints[list(active_set)])[:, 0]
        if change.max() <= _TOLERANCE or change.min() >= -_TOLERANCE:
            return True
    return False
