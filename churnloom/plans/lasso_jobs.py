"""Jobs that train and inspect the lasso. Unless given a stored table, they normalize the training features first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churnloom.features.cases import filter_labelled
from churnloom.features.normalized import fit_normalizer, build_model_inputs
from churnloom.features.tables import TRAIN_ENCODED, read_features
from churnloom.functions.dates import AS_OF
from churnloom.models.evaluation import (
    compute_calibration,
    compute_error_metrics,
    summarize_probabilities,
    compute_threshold_curve,
)
from churnloom.models.folds import FOLD_SEED, FOLDS, assign_fold
from churnloom.models.lasso import (
    PATH_STEPS,
    LassoModel,
    cross_validate,
    fit_path,
    screen_predictors,
    training_rows,
)
from churnloom.schemas import KEY, LABEL, TRAINING_COHORT
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import write_csv_report
from churnloom.sources.tables import read_table
from churnloom.storage.workspace import (
    get_job_folder,
    materialize,
    create_local_dataframe,
    store,
)


def lasso_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-validate the lasso, and report its penalties, in-sample log loss and a summary of its predictions.

    Writes ``curve.csv``, ``coefficients.csv`` for the one-standard-error penalty, and ``best_fit.json`` and the
    Parquet table ``probabilities`` for the best penalty.
    """
    return _train(
        _build_training_rows(spark, input_dir, as_of),
        get_job_folder(spark, output_dir, "lasso_cv"),
    )


def lasso_cv_stored(
    spark: SparkSession,
    table_path: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    steps: int = PATH_STEPS,
) -> DataFrame:
    """Run the ``lasso_cv`` workflow on a stored normalized table.

    All numeric columns other than the key and label are used as predictors.
    """
    rows = materialize(training_rows(read_features(spark, table_path)))
    return _train(
        rows, get_job_folder(spark, output_dir, "lasso_cv_stored"), folds, steps
    )


def predictor_screening(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure each predictor's univariate association with churn.

    The lasso path starts at the largest ``entry_penalty``.
    """
    return screen_predictors(_build_training_rows(spark, input_dir, as_of))


def lasso_path(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit the lasso along the regularization path and write each step's coefficients to ``coefficients.csv``."""
    models = dict(
        enumerate(fit_path(_build_training_rows(spark, input_dir, as_of)), start=1)
    )
    coefficients = create_local_dataframe(
        spark,
        (
            (step, model.penalty, *term)
            for step, model in models.items()
            for term in model.terms.items()
        ),
        "step int, penalty double, term string, coefficient double",
    )
    write_csv_report(
        coefficients,
        f"{get_job_folder(spark, output_dir, 'lasso_path')}/coefficients.csv",
    )
    return create_local_dataframe(
        spark,
        (
            (step, model.penalty, model.objective, model.deviance, model.nonzero)
            for step, model in models.items()
        ),
        "step int, penalty double, objective double, deviance double, nonzero int",
    )


def cv_folds(
    spark: SparkSession, input_dir: str, folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign each labelled subscriber to a cross-validation fold."""
    return filter_labelled(read_table(spark, input_dir, TRAINING_COHORT)).withColumn(
        "fold", assign_fold(folds, seed)
    )


def lasso_cv_curve(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the cross-validated deviance at each penalty, flagging the best and one-standard-error penalties."""
    return cross_validate(_build_training_rows(spark, input_dir, as_of)).curve(spark)


def lambda_select(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare ``lambda_min`` and ``lambda_1se`` by cross-validated deviance and number of nonzero coefficients."""
    cv = cross_validate(_build_training_rows(spark, input_dir, as_of))
    return create_local_dataframe(
        spark,
        (
            (
                rule,
                idx + 1,
                cv.path[idx].penalty,
                cv.mean_deviance[idx],
                cv.std_error[idx],
                cv.path[idx].nonzero,
            )
            for rule, idx in (("lambda_min", cv.best_at), ("lambda_1se", cv.sparse_at))
        ),
        "rule string, step int, penalty double, mean_deviance double, std_error double, nonzero int",
    )


def lasso_coefficients(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the coefficients of the sparse model at the one-standard-error penalty."""
    return _build_coefficient_table(
        spark, cross_validate(_build_training_rows(spark, input_dir, as_of)).sparse
    )


def lasso_predict(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each training row's churn probability at the best cross-validated penalty."""
    rows = _build_training_rows(spark, input_dir, as_of)
    return _predict_probabilities(rows, cross_validate(rows).best)


def score_calibration(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the lasso's predicted probabilities with observed churn in ten bins."""
    return compute_calibration(lasso_predict(spark, input_dir, as_of))


def score_threshold_curve(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the lasso's true and false positives at each probability threshold, along with the AUC."""
    rows = _build_training_rows(spark, input_dir, as_of)
    model = cross_validate(rows).best
    return compute_threshold_curve(_predict_probabilities(rows, model)).withColumn(
        "penalty", lit(model.penalty)
    )


def _build_training_rows(spark: SparkSession, input_dir: str, as_of: date) -> DataFrame:
    features = TRAIN_ENCODED.stored(spark, input_dir, as_of)
    return training_rows(build_model_inputs(features, fit_normalizer(features)))


def _build_coefficient_table(spark: SparkSession, model: LassoModel) -> DataFrame:
    terms = (
        (term, coefficient, model.penalty) for term, coefficient in model.terms.items()
    )
    return create_local_dataframe(
        spark, terms, "term string, coefficient double, penalty double"
    )


def _predict_probabilities(rows: DataFrame, model: LassoModel) -> DataFrame:
    passthrough_columns = [name for name in (KEY, LABEL) if name in rows.columns]
    return rows.select(
        *passthrough_columns,
        model.probability().alias("probability"),
        lit(model.penalty).alias("penalty"),
    )


def _train(
    rows: DataFrame, folder: str, folds: int = FOLDS, steps: int = PATH_STEPS
) -> DataFrame:
    spark = rows.sparkSession
    cv = cross_validate(rows, folds, steps)
    predictions = store(
        _predict_probabilities(rows, cv.best), f"{folder}/probabilities"
    )
    summary, log_loss, *_ = run_concurrently(
        spark,
        [
            lambda: summarize_probabilities(predictions, "penalty"),
            lambda: compute_error_metrics(predictions, col("probability"))
            .first()
            .log_loss,
            lambda: write_csv_report(cv.curve(spark), f"{folder}/curve.csv"),
            lambda: write_csv_report(
                _build_coefficient_table(spark, cv.sparse), f"{folder}/coefficients.csv"
            ),
            lambda: cv.best.save(spark, f"{folder}/best_fit.json"),
        ],
    )
    return summary.select(
        col("count").alias("n_rows"),
        lit(cv.path[0].penalty).alias("lambda_max"),
        col("penalty").alias("lambda_min"),
        lit(cv.sparse.penalty).alias("lambda_1se"),
        lit(log_loss).alias("log_loss"),
        *(name for name in summary.columns if name.startswith("p_")),
    )
