"""Fitting and calibrating linear classifiers on a bounded sample.

Hinge and log loss are minimised by dual coordinate descent (Hsieh et al., 2008; Yu et al., 2011).
It processes one example at a time and needs no learning rate and no memory beyond the weights.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# An example's feature indices, which must be unique, and their values.
Example = tuple[np.ndarray | slice, np.ndarray]

_MAX_EPOCHS = 60
_TOLERANCE = 0.02
# Epochs between full passes; the others skip examples whose dual variable is zero.
_FULL_EPOCH_INTERVAL = 6
_N_FOLDS = 4


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margin(self, example: Example) -> float:
        indices, values = example
        return float(self.weights[indices] @ values) + self.bias


Learner = Callable[[Sequence[Example], np.ndarray], LinearModel]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_hinge(
    examples: Sequence[Example], labels: np.ndarray, width: int, cost: float
) -> LinearModel:
    """Fit a linear SVM by minimising 0.5 * ||w||^2 + ``cost`` * hinge loss."""

    def solve_dual(dual: float, margin: float, squared_norm: float) -> float:
        return min(max(dual + (1 - margin) / squared_norm, 0.0), cost)

    return _fit_dual_coordinate_descent(examples, labels, width, solve_dual)


def fit_logistic(
    examples: Sequence[Example], labels: np.ndarray, width: int, cost: float
) -> LinearModel:
    """Fit a logistic regression by minimising 0.5 * ||w||^2 + ``cost`` * log loss."""

    def solve_dual(dual: float, margin: float, squared_norm: float) -> float:
        low, high = 0.0, cost
        while (high - low) * squared_norm > _TOLERANCE / 64:
            mid = (low + high) / 2
            gradient = (
                math.log(mid / (cost - mid)) + margin + squared_norm * (mid - dual)
            )
            low, high = (low, mid) if gradient > 0 else (mid, high)
        return (low + high) / 2

    return _fit_dual_coordinate_descent(examples, labels, width, solve_dual)


def _fit_dual_coordinate_descent(
    examples: Sequence[Example],
    labels: np.ndarray,
    width: int,
    solve_dual: Callable[[float, float, float], float],
) -> LinearModel:
    """Run dual coordinate descent, treating the bias as the weight of a constant feature of 1."""
    weights = np.zeros(width, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    signs = (2 * labels - 1).tolist()
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) + 1 for _, values in examples]
    converged = False
    for epoch in range(_MAX_EPOCHS):
        is_full_pass = converged or epoch % _FULL_EPOCH_INTERVAL == 0
        max_change = 0.0
        for i in rng.permutation(
            len(duals) if is_full_pass else np.flatnonzero(duals)
        ).tolist():
            indices, values = examples[i]
            active_weights = weights[indices]
            dual = solve_dual(
                duals[i],
                signs[i] * (float(active_weights @ values) + bias),
                squared_norms[i],
            )
            if step := (dual - duals[i]) * signs[i]:
                weights[indices] = active_weights + step * values
                bias, duals[i] = bias + step, dual
                max_change = max(max_change, abs(step) * squared_norms[i])
        converged = max_change < _TOLERANCE
        if converged and is_full_pass:
            break
    return LinearModel(weights, bias)


def calibrate(
    margins: np.ndarray,
    labels: np.ndarray,
    positive_prior: float,
    l2_penalty: float = 0.0,
) -> LinearModel:
    """Fit Platt scaling (Platt, 1999): the log-odds of label 1 as a linear function of margins.

    Examples are reweighted to match ``positive_prior``, the population rate of label 1. An
    ``l2_penalty`` on the coefficients spreads the weight across correlated margins.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    sample_weights = np.where(
        labels, positive_prior / n_positive, (1 - positive_prior) / n_negative
    )
    design = np.column_stack([margins, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    ridge = np.append(np.full(len(coefs) - 1, l2_penalty / len(labels)), 0) + 1e-6
    for _ in range(200):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (sample_weights * (probs - targets)) + ridge * coefs
        hessian = (design.T * sample_weights * probs * (1 - probs)) @ design + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))


def fit_calibrated(
    learner: Learner,
    examples: Sequence[Example],
    labels: np.ndarray,
    positive_prior: float,
) -> LinearModel:
    """Fit a model and calibrate its output to log-odds using out-of-fold margins.

    Falls back to in-sample margins if a class has too few examples for cross-validation.
    """
    model = learner(examples, labels)
    margins = np.array([model.margin(example) for example in examples])
    if np.bincount(labels).min() >= _N_FOLDS:
        folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
        for fold in range(_N_FOLDS):
            train_indices, holdout_indices = np.flatnonzero(
                folds != fold
            ), np.flatnonzero(folds == fold)
            fold_model = learner(
                [examples[i] for i in train_indices], labels[train_indices]
            )
            margins[holdout_indices] = [
                fold_model.margin(examples[i]) for i in holdout_indices
            ]
    calibrator = calibrate(margins, labels, positive_prior)
    slope = float(calibrator.weights[0])
    return LinearModel(model.weights * slope, model.bias * slope + calibrator.bias)
