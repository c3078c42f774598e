"""Batched solver that fits many L1-penalized logistic regressions in a few shared passes over the data.

Cross-validating 100 penalties on 10 folds requires 1,100 fits. Run sequentially, as in MLlib, they take tens of
thousands of passes. Here the executors aggregate the loss, gradient and Hessian of all unconverged fits in each
pass. Each fit then takes one proximal Newton step, which only needs a matrix with one row per predictor.

See Lee, Sun and Saunders (2014), "Proximal Newton-Type Methods for Minimizing Composite Functions", and, for the
step itself, Osborne, Presnell and Turlach (2000), "A New Approach to Variable Selection in Least Squares Problems".
"""

import logging
import math
from dataclasses import dataclass

import numpy as np

from churnloom.operators.matrix_sums import RowBlocks

logger = logging.getLogger(__name__)

NO_FOLD = 0

# Held-out probabilities are clipped to [eps, 1 - eps] so that a single row can't dominate penalty selection.
HELD_OUT_EPSILON = 1e-5

# A fit has converged when its next step would reduce the objective by less than this.
TOLERANCE = 1e-10
MAX_PASSES = 100

# Number of elements in each fits-by-rows matrix a task processes, small enough to fit in the CPU cache.
_CELLS_PER_BATCH = 50_000

# Added to the Hessian's diagonal, since one-hot columns make it singular. Does not change the optimum.
_DAMPING = 1e-10
_GRADIENT_TOLERANCE = 1e-12
_MAX_ACTIVE_SET_STEPS = 500


@dataclass(frozen=True)
class DesignMatrix:
    """Training rows, each consisting of a fold number, a 0/1 label, a constant 1 and the predictors.

    ``basis`` maps the constant and the predictors to the fitted terms, with the intercept first.
    ``fold_sizes[f]`` is the number of rows in fold ``f``; ``NO_FOLD`` is always empty.
    """

    rows: RowBlocks
    basis: np.ndarray
    fold_sizes: np.ndarray


@dataclass(frozen=True)
class FitResults:
    """The weights (intercept first), mean training loss and total held-out loss of each fit."""

    weights: np.ndarray
    loss: np.ndarray
    held_out_loss: np.ndarray


def fit_batch(
    design: DesignMatrix,
    penalties: np.ndarray,
    held_out_folds: np.ndarray,
    initial_weights: np.ndarray,
) -> FitResults:
    """Fit a batch of L1-penalized logistic regressions with the proximal Newton method.

    Fit ``i`` minimizes the mean log loss outside fold ``held_out_folds[i]`` plus ``penalties[i] @ abs(weights)``.
    """
    num_fits = len(initial_weights)
    trial_weights = initial_weights.copy()
    best_weights = initial_weights.copy()
    best_objective, final_loss, held_out_loss = np.full((3, num_fits), np.inf)
    pending = np.arange(num_fits)
    for iteration in range(1, MAX_PASSES + 1):
        weights = trial_weights[pending]
        penalty = penalties[pending]
        loss, held_out_loss[pending], gradient, hessian = _compute_loss_and_derivatives(
            design, weights, held_out_folds[pending]
        )
        objective = loss + np.vecdot(penalty, np.abs(weights))

        next_weights = _minimize_quadratic(
            hessian, gradient - np.matvec(hessian, weights), penalty, weights
        )
        step = next_weights - weights
        final_loss[pending] = loss + np.vecdot(
            step, gradient + np.matvec(hessian, step) / 2
        )
        predicted_decrease = (
            objective - final_loss[pending] - np.vecdot(penalty, np.abs(next_weights))
        )

        # Backtrack: if a step overshot and increased the objective, retry with half the step size.
        improved = objective <= best_objective[pending] + TOLERANCE
        best_weights[pending[improved]], best_objective[pending[improved]] = (
            weights[improved],
            objective[improved],
        )
        trial_weights[pending] = np.where(
            improved[:, None], next_weights, (weights + best_weights[pending]) / 2
        )
        pending = pending[~(improved & (predicted_decrease < TOLERANCE))]
        logger.info(
            "Pass %d leaves %d of %d fits unfinished", iteration, len(pending), num_fits
        )
        if not len(pending):
            return FitResults(trial_weights, final_loss, held_out_loss)
    raise ArithmeticError(
        f"{len(pending)} lasso fits did not converge in {MAX_PASSES} passes"
    )


def _compute_loss_and_derivatives(
    design: DesignMatrix, weights: np.ndarray, held_out_folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each fit's mean loss, held-out loss, gradient and Hessian in a single pass over the data.

    Fits with identical weights, such as those with the same penalty at initialization, are evaluated once per fold.
    """
    num_fits, num_terms = weights.shape
    basis, (triu_rows, triu_cols) = design.basis, np.triu_indices(num_terms)
    shape = num_fits, 2 + num_terms + len(triu_rows)
    unique_weights, inverse_indices = np.unique(weights, axis=0, return_inverse=True)
    min_loss = -math.log1p(-HELD_OUT_EPSILON)
    max_loss = -math.log(HELD_OUT_EPSILON)

    def sum_batch(
        batch_weights: np.ndarray, signed_terms: np.ndarray, term_products: np.ndarray
    ) -> np.ndarray:
        odds = np.exp((batch_weights @ signed_terms).clip(-700, 700))
        p_correct = 1 / (1 + odds)
        losses = -np.log(p_correct)
        p_incorrect = odds * p_correct
        clipped_loss = losses.clip(min_loss, max_loss).sum(axis=1)
        return np.column_stack(
            [
                clipped_loss,
                losses.sum(axis=1),
                p_incorrect @ signed_terms.T,
                (p_incorrect * p_correct) @ term_products.T,
            ]
        )

    def sum_block(block: np.ndarray) -> np.ndarray:
        total = np.zeros(shape)
        for fold in np.unique(block[:, 0]):
            fold_data = block[block[:, 0] == fold].T
            is_held_out = held_out_folds == fold
            # Flip the sign for churners so that a positive margin means a misclassification for either label.
            signed_terms = basis.T @ fold_data[2:] * (1 - 2 * fold_data[1])
            term_products = signed_terms[triu_rows] * signed_terms[triu_cols]
            batches = np.array_split(
                unique_weights,
                min(
                    len(unique_weights),
                    math.ceil(
                        len(unique_weights) * len(fold_data.T) / _CELLS_PER_BATCH
                    ),
                ),
            )
            sums = np.vstack(
                [sum_batch(batch, signed_terms, term_products) for batch in batches]
            )[inverse_indices]
            sums[is_held_out, 1:] = sums[~is_held_out, 0] = 0
            total += sums
        return total

    sums = design.rows.sum(sum_block, shape)
    means = (
        sums / (design.fold_sizes.sum() - design.fold_sizes[held_out_folds])[:, None]
    )
    hessian = np.empty((num_fits, num_terms, num_terms))
    hessian[:, triu_rows, triu_cols] = hessian[:, triu_cols, triu_rows] = means[
        :, 2 + num_terms :
    ]
    return (
        means[:, 1],
        sums[:, 0],
        means[:, 2 : 2 + num_terms],
        hessian + _DAMPING * np.eye(num_terms),
    )


def _minimize_quadratic(
    hessian: np.ndarray,
    linear: np.ndarray,
    penalty: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize ``w'Hw / 2 + linear'w + penalty'|w|`` for each fit with an active-set method.

    The nonzero weights solve a linear system with their signs fixed; a weight that would change sign leaves the
    active set. Once they are stationary, the zero weight with the largest KKT violation enters, until no
    violations remain.
    """
    weights = initial_weights.copy()
    pending = np.arange(len(initial_weights))
    for _ in range(_MAX_ACTIVE_SET_STEPS):
        weights[pending], is_optimal = _active_set_step(
            hessian[pending], linear[pending], penalty[pending], weights[pending]
        )
        pending = pending[~is_optimal]
        if not len(pending):
            break
    return weights


def _active_set_step(
    hessian: np.ndarray, linear: np.ndarray, penalty: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Take one active-set step and return the updated weights and a mask of the fits that were already optimal."""
    identity = np.eye(weights.shape[1], dtype=bool)
    gradient = linear + np.matvec(hessian, weights)
    signs = np.sign(weights)
    is_stationary = np.all(
        (signs == 0) | (np.abs(gradient + penalty * signs) <= _GRADIENT_TOLERANCE),
        axis=1,
        keepdims=True,
    )
    violation = np.where(signs == 0, np.abs(gradient) - penalty, 0)
    # Compare in float32 so that ties between duplicate predictors go to the first one, regardless of rounding noise.
    is_entering = (
        is_stationary
        & identity[violation.astype(np.float32).argmax(axis=1)]
        & (violation > 10 * _GRADIENT_TOLERANCE)
    )
    is_optimal = is_stationary[:, 0] & ~is_entering.any(axis=1)

    signs = np.where(is_entering, -np.sign(gradient), signs)
    is_active = (signs != 0) & ~is_optimal[:, None]
    active_hessian = np.where(
        is_active[:, :, None] & is_active[:, None, :], hessian, identity
    )
    step = -np.linalg.solve(
        active_hessian, ((gradient + penalty * signs) * is_active)[:, :, None]
    )[:, :, 0]
    zero_crossing = np.divide(
        -weights,
        step,
        out=np.full_like(step, np.inf),
        where=(penalty > 0) & (signs * step < 0),
    )
    step_size = np.minimum(zero_crossing.min(axis=1, keepdims=True), 1)
    return (
        np.where(zero_crossing <= step_size, 0, weights + step_size * step),
        is_optimal,
    )
