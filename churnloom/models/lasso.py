"""Lasso logistic regression for churn: single fits, the regularization path and cross-validation.

The objective is the mean log loss plus the penalty times the L1 norm of the coefficients, each scaled by its
predictor's population standard deviation over the training rows. The intercept is not penalized.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from churnloom.features.cases import filter_labelled, drop_null_rows
from churnloom.features.normalized import get_predictor_columns
from churnloom.functions.statistics import varies
from churnloom.models.folds import FOLD_SEED, FOLDS, assign_fold
from churnloom.models.newton import NO_FOLD, DesignMatrix, FitResults, fit_batch
from churnloom.operators.matrix_sums import RowBlocks, row_blocks
from churnloom.operators.profiling import aggregate_per_name
from churnloom.schemas import KEY, LABEL
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe

PATH_STEPS = 100

# Ratio of the smallest to the largest penalty on the regularization path.
MIN_PENALTY_RATIO = 1e-4

# Fitting is compute-bound, so tasks are sized by row count rather than by bytes.
_FEWEST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 500_000

# A variance this small relative to the mean square is treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-13

_SINGLE_CLASS_MESSAGE = (
    f"The lasso needs training rows of both labels, {LABEL} 0 and {LABEL} 1"
)


@dataclass(frozen=True)
class LassoModel:
    """A model fitted at a single penalty, with coefficients on the scale of the training columns."""

    penalty: float
    intercept: float
    coefficients: dict[str, float]
    objective: float
    deviance: float

    @property
    def nonzero(self) -> int:
        return sum(weight != 0 for weight in self.coefficients.values())

    @property
    def terms(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.coefficients}

    def probability(self) -> Column:
        """Return the churn probability as a native column expression; null if any predictor is null."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LassoModel":
        return cls(**json.loads(files.read_text(spark, path)))


@dataclass(frozen=True)
class CrossValidationResult:
    """The regularization path fitted on all rows, with the held-out deviance for each penalty."""

    path: Sequence[LassoModel]
    mean_deviance: Sequence[float]
    std_error: Sequence[float]

    @property
    def best_at(self) -> int:
        """Index of the lowest mean deviance; ties go to the larger penalty."""
        return int(np.argmin(self.mean_deviance))

    @property
    def sparse_at(self) -> int:
        """Index of the largest penalty whose mean deviance is within one standard error of the minimum."""
        threshold = self.mean_deviance[self.best_at] + self.std_error[self.best_at]
        return next(
            i for i, deviance in enumerate(self.mean_deviance) if deviance <= threshold
        )

    @property
    def best(self) -> LassoModel:
        return self.path[self.best_at]

    @property
    def sparse(self) -> LassoModel:
        return self.path[self.sparse_at]

    def curve(self, spark: SparkSession) -> DataFrame:
        best_index = self.best_at
        sparse_index = self.sparse_at
        return create_local_dataframe(
            spark,
            (
                (
                    i + 1,
                    model.penalty,
                    self.mean_deviance[i],
                    self.std_error[i],
                    i == best_index,
                    i == sparse_index,
                )
                for i, model in enumerate(self.path)
            ),
            "step int, penalty double, mean_deviance double, std_error double, is_min boolean, is_1se boolean",
        )


def training_rows(features: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a label and no nulls."""
    return drop_null_rows(filter_labelled(features))


def screen_predictors(rows: DataFrame) -> DataFrame:
    """Compute each predictor's standard deviation, correlation with churn and entry penalty.

    Below its entry penalty, a predictor would have a nonzero coefficient in a univariate model.
    """
    label = col(LABEL)

    def build_metrics(column: Column) -> dict[str, Column]:
        stddev = stddev_pop(column) * varies(column).cast("int")
        scaled_covariance = when(
            varies(label), try_divide(covar_pop(column, label), stddev)
        )
        return {
            "stddev": stddev,
            "correlation": try_divide(scaled_covariance, stddev_pop(label)),
            "entry_penalty": coalesce(
                F.abs(scaled_covariance), when(stddev.isNotNull(), 0.0)
            ),
        }

    return aggregate_per_name(
        rows,
        {name: build_metrics(col(name)) for name in get_predictor_columns(rows)},
        label="predictor",
    )


def fit_lasso(rows: DataFrame, penalty: float) -> LassoModel:
    """Fit a lasso model with the given penalty on the output of ``training_rows``."""
    if not penalty >= 0:
        raise ValueError(f"The penalty can't be {penalty}")
    penalties = np.array([penalty], dtype=float)
    with _prepare_problem(rows) as problem:
        return problem.models(penalties, problem.fit_all_rows(penalties))[0]


def fit_path(rows: DataFrame, steps: int = PATH_STEPS) -> list[LassoModel]:
    """Fit models at geometrically decreasing penalties, starting from the smallest that zeroes all coefficients."""
    with _prepare_problem(rows) as problem:
        penalties = problem.penalty_path(steps)
        return problem.models(penalties, problem.fit_all_rows(penalties))


def cross_validate(
    rows: DataFrame, folds: int = FOLDS, steps: int = PATH_STEPS, seed: int = FOLD_SEED
) -> CrossValidationResult:
    """Fit the regularization path on all rows and evaluate each penalty with k-fold cross-validation.

    If there is no key column, folds are assigned by hashing all columns.
    """
    with _prepare_problem(rows, folds, seed) as problem:
        nonempty_folds = np.flatnonzero(problem.design.fold_sizes)
        if len(nonempty_folds) < 2:
            raise ValueError(
                "Cross-validation needs training rows in at least two folds"
            )
        penalties = problem.penalty_path(steps)
        full_fits = problem.fit_all_rows(penalties)
        fold_fits = problem.fit_without(nonempty_folds, penalties, full_fits)
    fold_sizes = problem.design.fold_sizes[nonempty_folds]
    deviances = (
        2
        * fold_fits.held_out_loss.reshape(len(nonempty_folds), steps)
        / fold_sizes[:, None]
    )
    mean = np.average(deviances, axis=0, weights=fold_sizes)
    variance = np.average((deviances - mean) ** 2, axis=0, weights=fold_sizes)
    std_error = np.sqrt(variance / (len(nonempty_folds) - 1))
    return CrossValidationResult(
        problem.models(penalties, full_fits), mean.tolist(), std_error.tolist()
    )


class _Moments:
    """Churn rate and per-predictor mean, standard deviation and covariance with the label, computed from sums."""

    def __init__(self, sums: np.ndarray):
        means, mean_squares, cross_moments = sums / sums[0, 0]
        self.churn_share = cross_moments[0]
        self.mean = means[1:]
        variance = mean_squares[1:] - self.mean**2
        self.varies = variance > _VARIANCE_TOLERANCE * mean_squares[1:]
        self.stddev = np.sqrt(np.where(self.varies, variance, 0))
        self.covariance = cross_moments[1:] - self.mean * self.churn_share

    @staticmethod
    def sums_per_fold(blocks: RowBlocks, folds: int) -> np.ndarray:
        """Sum ``x``, ``x**2`` and ``x * label`` for the constant and each predictor, indexed by fold number."""

        def sum_block(block: np.ndarray) -> np.ndarray:
            fold_mask = np.arange(folds + 1)[:, None] == block[:, 0]
            label = block[:, 1:2]
            values = block[:, 2:]
            return fold_mask @ np.hstack([values, values**2, values * label])

        return blocks.sum(sum_block, (folds + 1, 3, blocks.width - 2))


class _LassoProblem:
    """Training data prepared for the solver, with constant predictors dropped and the rest standardized.

    The blocks store the predictors minus ``origin`` to avoid precision loss in the sums of squares.
    """

    def __init__(self, blocks: RowBlocks, origin: dict[str, float], folds: int):
        self.origin = origin
        self.fold_sums = _Moments.sums_per_fold(blocks, folds)
        self.moments = moments = _Moments(self.fold_sums.sum(axis=0))
        if not 0 < moments.churn_share < 1:
            raise ValueError(_SINGLE_CLASS_MESSAGE)
        centred = np.vstack([-moments.mean, np.eye(len(origin))])
        intercept = np.eye(len(origin) + 1, 1)
        basis = np.hstack(
            [intercept, centred[:, moments.varies] / moments.stddev[moments.varies]]
        )
        self.design = DesignMatrix(blocks, basis, self.fold_sums[:, 0, 0])

    def penalty_path(self, steps: int) -> np.ndarray:
        has_variance = self.moments.varies
        max_penalty = np.max(
            np.abs(self.moments.covariance[has_variance])
            / self.moments.stddev[has_variance],
            initial=0,
        )
        # The last digits depend on summation order, so round up to keep the path reproducible across jobs.
        return (
            math.ceil(max_penalty * 1e12)
            / 1e12
            * np.geomspace(1, MIN_PENALTY_RATIO, steps)
        )

    def fit_all_rows(self, penalties: np.ndarray) -> FitResults:
        l1_penalties = np.outer(penalties, self._unit_costs(NO_FOLD))
        initial_weights = np.zeros_like(l1_penalties)
        initial_weights[:, 0] = math.log(
            self.moments.churn_share / (1 - self.moments.churn_share)
        )
        return fit_batch(
            self.design, l1_penalties, np.full(len(penalties), NO_FOLD), initial_weights
        )

    def fit_without(
        self, folds: np.ndarray, penalties: np.ndarray, full_fits: FitResults
    ) -> FitResults:
        """Fit each held-out fold and penalty, ordered by fold first and warm-started from the full-data fits."""
        l1_penalties = np.vstack(
            [np.outer(penalties, self._unit_costs(fold)) for fold in folds]
        )
        initial_weights = np.tile(full_fits.weights, (len(folds), 1))
        return fit_batch(
            self.design, l1_penalties, np.repeat(folds, len(penalties)), initial_weights
        )

    def models(self, penalties: np.ndarray, fits: FitResults) -> list[LassoModel]:
        terms = fits.weights @ self.design.basis.T
        coefficients = terms[:, 1:]
        intercepts = terms[:, 0] - coefficients @ np.array(list(self.origin.values()))
        objectives = fits.loss + penalties * (
            np.abs(coefficients) @ self.moments.stddev
        )
        return [
            LassoModel(
                penalty, intercept, dict(zip(self.origin, weights)), objective, 2 * loss
            )
            for penalty, intercept, weights, objective, loss in zip(
                *(
                    values.tolist()
                    for values in (
                        penalties,
                        intercepts,
                        coefficients,
                        objectives,
                        fits.loss,
                    )
                )
            )
        ]

    def _unit_costs(self, held_out_fold: int) -> np.ndarray:
        """Return the penalty factor for each solver weight, based on the standard deviations in the training folds.

        A predictor that is constant in those folds is collinear with the intercept, so any positive factor zeroes it.
        """
        has_variance = self.moments.varies
        train_moments = _Moments(
            np.delete(self.fold_sums, held_out_fold, axis=0).sum(axis=0)
        )
        stddev_ratio = (
            train_moments.stddev[has_variance] / self.moments.stddev[has_variance]
        )
        return np.array([0, *np.where(stddev_ratio > 0, stddev_ratio, 1)])


@contextmanager
def _prepare_problem(
    rows: DataFrame, folds: int = 1, seed: int = FOLD_SEED
) -> Iterator[_LassoProblem]:
    predictors = get_predictor_columns(rows)
    min_values = struct(
        *(F.min(name).cast("double").alias(name) for name in predictors)
    )
    row_count, origin = rows.agg(count("*"), min_values).first()
    if not row_count:
        raise ValueError(_SINGLE_CLASS_MESSAGE)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            row_count / _MOST_ROWS_PER_TASK,
            min(row_count / _FEWEST_ROWS_PER_TASK, num_cores),
        )
    )
    fold = assign_fold(folds, seed, [KEY] if KEY in rows.columns else rows.columns)
    shifted = ((col(name) - origin[name]).alias(name) for name in predictors)
    with row_blocks(
        rows.select(fold.alias("_fold"), LABEL, lit(1).alias("_one"), *shifted),
        num_partitions,
    ) as blocks:
        yield _LassoProblem(blocks, origin.asDict(), folds)
