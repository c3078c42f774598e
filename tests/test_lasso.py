import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from churnloom.models.evaluation import compute_calibration, compute_threshold_curve
from churnloom.models.lasso import (
    CrossValidationResult,
    cross_validate,
    fit_lasso,
    fit_path,
)
from churnloom.models.scorer import ChurnScorer
from churnloom.operators import matrix_sums
from churnloom.plans import lasso_jobs, scoring
from churnloom.storage.workspace import create_local_dataframe
from tests import brute_force_lasso as brute
from tests.helpers import assert_same_rows, run_sql_spec


class ReferenceData:
    """Normalized training and scoring data for an input directory, computed by the SQL specs and held in memory."""

    def __init__(self, folder: str):
        self.rows = run_sql_spec(folder, "normalize_train").to_pandas().dropna()
        self.predictors = list(self.rows.columns[2:])
        self.x, self.y = self.rows[self.predictors].to_numpy(
            float
        ), self.rows.is_churn.to_numpy(float)
        self.scoring = run_sql_spec(folder, "normalize_score_as_trained").to_pandas()

    def scores(self, penalty: float) -> list[tuple]:
        coefficients = brute.fit(self.x, self.y, penalty)
        probabilities = brute.predict_probabilities(
            self.scoring[self.predictors].to_numpy(float), coefficients
        )
        return list(zip(self.scoring.msno, probabilities.tolist()))


training = cache(ReferenceData)


def make_training_dataframe(spark, x, y):
    ddl = ", ".join(
        ["msno string", "is_churn bigint", *(f"x{i} double" for i in range(x.shape[1]))]
    )
    return create_local_dataframe(
        spark, ((str(i), int(y[i]), *x[i].tolist()) for i in range(len(y))), ddl
    )


def get_coefficients(model) -> np.ndarray:
    return np.array(list(model.terms.values()))


@pytest.fixture(scope="module")
def curve(spark, awkward):
    return lasso_jobs.lasso_cv_curve(spark, awkward).collect()


@pytest.fixture(scope="module")
def chosen(curve):
    """Return the minimum-deviance and one-standard-error penalties."""
    (penalty_min,), (penalty_1se,) = (
        [row.penalty for row in curve if row[flag]] for flag in ("is_min", "is_1se")
    )
    return penalty_min, penalty_1se


def test_fit_lasso_matches_mllib(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 4)) * [1, 10, 0.1, 1] + [0, 50, 0, 0]
    df = make_training_dataframe(
        spark,
        x,
        rng.random(400) < brute.predict_probabilities(x, np.array([-6, 1, 0.1, 0, 0])),
    )
    assembled_df = (
        VectorAssembler(inputCols=df.columns[2:], outputCol="features")
        .transform(df)
        .coalesce(1)
    )
    # Rescale the penalty because MLlib standardizes with the sample standard deviation.
    penalty = 0.03 * math.sqrt(399 / 400)
    mllib_model = LogisticRegression(
        labelCol="is_churn", regParam=penalty, elasticNetParam=1, tol=1e-12
    ).fit(assembled_df)
    assert get_coefficients(fit_lasso(df, 0.03)) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-4
    )


def test_fit_path_handles_constant_duplicate_offset_and_separating_predictors(spark):
    rng = np.random.default_rng(2)
    signal, noise = rng.normal(size=(2, 200))
    x = np.column_stack(
        [signal, signal, np.full(200, 0.1), noise + 1e6, np.arange(200) == 7]
    )
    y = signal > 0.3
    for model in fit_path(make_training_dataframe(spark, x, y), steps=12):
        assert (
            brute.max_kkt_violation(x, y, model.penalty, get_coefficients(model)) < 1e-7
        )
        assert model.coefficients["x2"] == 0


def test_cross_validation_handles_single_positive_example(spark):
    x = np.random.default_rng(3).normal(size=(12, 2))
    cv_result = cross_validate(
        make_training_dataframe(spark, x, np.arange(12) == 0), steps=5
    )
    assert np.isfinite([*cv_result.mean_deviance, *cv_result.std_error]).all()


@pytest.mark.parametrize(
    "deviances, best, sparse",
    [([1.0, 0.83, 0.80, 0.81], 2, 1), ([0.9, 0.8, 0.8, 0.8], 1, 1)],
)
def test_selects_min_deviance_and_1se_penalties(deviances, best, sparse):
    cv_result = CrossValidationResult(
        path=[], mean_deviance=deviances, std_error=[0.05] * 4
    )
    assert (cv_result.best_at, cv_result.sparse_at) == (best, sparse)


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 0, 0]])
def test_fit_lasso_requires_both_classes(spark, labels):
    with pytest.raises(ValueError, match="both labels"):
        fit_lasso(
            make_training_dataframe(spark, np.arange(3.0).reshape(3, 1), labels), 0.1
        )


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(matrix_sums, "FAN_IN", 3)
    monkeypatch.setattr(matrix_sums, "MAX_FETCHED_CELLS", 4)
    with matrix_sums.row_blocks(
        spark.range(10).selectExpr("1", "id"), partitions=12
    ) as blocks:
        assert blocks.sum(lambda block: block.T @ block, (2, 2)).tolist() == [
            [10, 45],
            [45, 285],
        ]


def test_folds_are_balanced_per_label_and_depend_on_seed(spark, medium):
    assignments = lasso_jobs.cv_folds(spark, medium).collect()
    label_counts = Counter(row.is_churn for row in assignments)
    fold_sizes = Counter((row.is_churn, row.fold) for row in assignments)
    assert set(fold_sizes) == {
        (label, fold) for label in (0, 1) for fold in range(1, 11)
    }
    assert all(
        abs(size - label_counts[label] / 10) <= 1.5 * math.sqrt(label_counts[label])
        for (label, _), size in fold_sizes.items()
    )
    assert (
        len(
            set(assignments) & set(lasso_jobs.cv_folds(spark, medium, seed=2).collect())
        )
        < len(assignments) / 8
    )


def test_calibration_keeps_empty_bins_and_puts_probability_one_in_last_bin(spark):
    scored_df = create_local_dataframe(
        spark,
        [(0, 0.0), (1, 0.2), (1, 1.0), (1, None)],
        "is_churn bigint, probability double",
    )
    assert_same_rows(
        compute_calibration(scored_df, bands=3),
        [(0, 2, 1, 0.1, 0.5), (1, 0, 0, None, None), (2, 1, 1, 1.0, 1.0)],
    )


def test_scoring_raises_on_missing_predictor_column(spark):
    x = np.random.default_rng(4).normal(size=(50, 2)) * 5
    df = make_training_dataframe(spark, x, x[:, 0] > 0)
    with pytest.raises(ValueError, match="predictors x1"):
        ChurnScorer.fit(df, 0.1).score(df.drop("x1"), "msno")


def test_threshold_curve_matches_hand_computed_values(spark):
    scored_rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.1, 0)]
    curve_df = compute_threshold_curve(
        create_local_dataframe(
            spark, scored_rows, "probability double, is_churn bigint"
        )
    )
    expected = [
        (1, 0.9, 1, 0, 1.0, 0.5, 0.0),
        (2, 0.5, 2, 2, 0.5, 1.0, 2 / 3),
        (3, 0.1, 2, 3, 0.4, 1.0, 1.0),
    ]
    assert_same_rows(curve_df, [(*row, 5 / 6) for row in expected])
