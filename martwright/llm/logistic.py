"""Logistic regression on a bounded sample, with calibrated output."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50

# Features are stored in half precision, and only this many rows are upcast at a time.
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class LinearModel:
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    offset: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.offset


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: float = 0.0
) -> LinearModel:
    """Fit by Newton's method, with a unit-variance normal prior of mean `prior` per coefficient.

    The prior guarantees a unique solution, even for empty, single-class or separable data.
    """
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def evaluate_loss(coef: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and Hessian."""
        loss = np.square(coef - prior_mean).sum() / 2
        gradient = coef - prior_mean
        hessian = np.eye(len(coef))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            design = np.column_stack([features[batch], np.ones(len(targets[batch]))])
            logits = design @ coef
            probs = np.exp(-np.logaddexp(0, -logits))
            loss += weights[batch] @ (np.logaddexp(0, logits) - targets[batch] * logits)
            gradient += design.T @ (weights[batch] * (probs - targets[batch]))
            design *= np.sqrt(weights[batch] * probs * (1 - probs))[:, None]
            hessian += design.T @ design
        return loss, gradient, hessian

    coef, (loss, gradient, hessian) = prior_mean, evaluate_loss(prior_mean)
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while (trial := evaluate_loss(coef - step))[0] > loss:
            step /= 2
        coef, (loss, gradient, hessian) = coef - step, trial
    return LinearModel(coef[:-1], float(coef[-1]))


def calibrate(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling using held-out rows. Empty input leaves the model unchanged."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    calibrator = fit_logistic(
        model(features)[:, None], targets, np.ones(len(labels)), prior=1.0
    )
    slope = max(float(calibrator.weights[0]), 0.0)
    return LinearModel(slope * model.weights, slope * model.offset + calibrator.offset)
