"""In-memory reference lasso using accelerated proximal gradient descent, a different solver from the library's."""

import numpy as np


def predict_probabilities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(params[0] + x @ params[1:])))


def mean_log_loss(y: np.ndarray, y_pred: np.ndarray, eps: float = 1e-15) -> float:
    clipped = y_pred.clip(eps, 1 - eps)
    return float(-np.mean(y * np.log(clipped) + (1 - y) * np.log(1 - clipped)))


def objective(
    x: np.ndarray, y: np.ndarray, penalty: float, params: np.ndarray
) -> float:
    return mean_log_loss(y, predict_probabilities(x, params)) + penalty * float(
        np.abs(params[1:]) @ x.std(axis=0)
    )


def max_kkt_violation(
    x: np.ndarray, y: np.ndarray, penalty: float, params: np.ndarray
) -> float:
    """Return the largest violation of the objective's KKT optimality conditions."""
    residuals = predict_probabilities(x, params) - y
    gradient = (x - x.mean(axis=0)).T @ residuals / len(y)
    l1_penalties = penalty * x.std(axis=0)
    violations = np.where(
        params[1:] == 0,
        np.abs(gradient) - l1_penalties,
        np.abs(gradient + l1_penalties * np.sign(params[1:])),
    )
    return max(abs(residuals.mean()), violations.max())


def fit(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fit an L1-regularized logistic regression and return the intercept followed by the coefficients."""
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    design = np.column_stack([np.ones(len(y)), (x - x.mean(axis=0)) / scale])
    step_size = 4 * len(y) / np.linalg.norm(design, 2) ** 2
    soft_thresholds = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(200_000):
        prox_input = lookahead - step_size * design.T @ (
            1 / (1 + np.exp(-design @ lookahead)) - y
        ) / len(y)
        new_weights = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - soft_thresholds, 0
        )
        if np.abs(new_weights - lookahead).max() < 1e-10:
            coefficients = new_weights[1:] / scale
            return np.array(
                [new_weights[0] - coefficients @ x.mean(axis=0), *coefficients]
            )
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    raise AssertionError("The brute-force fit did not converge")
