"""NumPy helpers shared by several operators."""

import numpy as np

_NEWTON_STEPS = 100
_TOLERANCE = 1e-8


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def duplicate_group_ids(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank as its group id, or -1 if the key occurs only once."""
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[group_ids] > 1, group_ids, -1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> float:
    return float(counts @ (np.logaddexp(0, log_odds) - targets * log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_strength: float,
) -> np.ndarray:
    """Fit a logistic regression with the damped Newton method, using `counts` as sample weights.

    Targets may be probabilities. Weights are L2-regularized towards `prior`, and equal it for empty input.
    """
    features = features.reshape(len(targets), len(prior))

    def objective(weights: np.ndarray) -> float:
        return log_loss(features @ weights, targets, counts) + l2_strength / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_strength * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
