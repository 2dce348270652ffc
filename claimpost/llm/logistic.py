"""Logistic regression on a small table of counts pre-aggregated in Spark."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def log_loss(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> float:
    logits = features @ weights
    return float(counts @ (np.logaddexp(0, logits) - targets * logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    start: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression weights with Newton's method. ``targets`` may be soft labels.

    ``counts`` is the number of examples each row represents. The ``ridge`` (L2) penalty shrinks the
    weights towards ``start``, so weights unconstrained by the data keep their initial values.
    """

    def objective(weights: np.ndarray) -> float:
        penalty = ridge / 2 * np.sum((weights - start) ** 2)
        return log_loss(features, targets, counts, weights) + penalty

    weights = start
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * (weights - start)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(start)), gradient)
        while (
            objective(weights - step) > objective(weights)
            and np.abs(step).max() > _TOLERANCE
        ):
            step = step / 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def marginal_loss(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    start: np.ndarray,
    ridge: float,
) -> float:
    """Return the negative log marginal likelihood for ``ridge`` (Laplace approximation)."""
    weights = fit_logistic(features, targets, counts, start, ridge)
    probs = sigmoid(features @ weights)
    hessian = (features.T * (counts * probs * (1 - probs))) @ features
    log_det = np.linalg.slogdet(np.eye(len(start)) + hessian / ridge).logabsdet
    penalty = ridge * np.sum((weights - start) ** 2)
    return log_loss(features, targets, counts, weights) + (penalty + log_det) / 2
