"""End-to-end pipeline from raw CSV files to a CSV file of scores, for teams whose tools only exchange CSV."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from churnloom.features.normalized import ENCODED_PREDICTORS
from churnloom.features.tables import (
    SCORE_ENCODED,
    TRAIN_ENCODED,
    TRAIN_FOREST,
    read_features,
    read_history,
)
from churnloom.functions.dates import AS_OF
from churnloom.models.evaluation import compute_error_metrics
from churnloom.models.forest import USUAL_FOREST, ForestSettings
from churnloom.models.lasso import LassoModel
from churnloom.operators.scaling import Normalizer
from churnloom.plans.forest_jobs import forest_fit_stored
from churnloom.plans.lasso_jobs import lasso_cv_stored
from churnloom.plans.normalization import normalize_stored
from churnloom.schemas import KEY, LABEL, SCORING_COHORT, TRAINING_COHORT
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import (
    make_csv_writer,
    read_csv_export,
    write_csv_shards,
)
from churnloom.storage.workspace import get_job_folder, materialize


def churn_run_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
    settings: ForestSettings = USUAL_FOREST,
) -> DataFrame:
    """Train both models and score the cohort, passing tables between stages as CSV shards.

    The stages are the stored-table jobs, and each writes its reports to its own folder. Returns the contents of
    ``scores.csv`` with the penalty and the training metrics of both models.
    """
    folder = get_job_folder(spark, output_dir, "churn_run_csv")
    write_scores = make_csv_writer(spark, f"{folder}/scores.csv", single_file)
    _write_features(spark, input_dir, folder, as_of)
    training_tasks = [
        partial(_train_lasso, spark, folder),
        partial(_train_forest, spark, folder, settings),
    ]
    lasso_metrics, forest_metrics = run_concurrently(spark, training_tasks)
    scores = _scores(spark, folder)
    write_scores(scores)
    return read_csv_export(spark, f"{folder}/scores.csv", scores.schema).withColumns(
        {
            "penalty": lit(lasso_metrics.lambda_min),
            "n_rows": lit(lasso_metrics.n_rows).cast("bigint"),
            "lambda_max": lit(lasso_metrics.lambda_max),
            "log_loss": lit(lasso_metrics.log_loss),
            "forest_rows": lit(forest_metrics.row_count).cast("bigint"),
            "forest_mse": lit(forest_metrics.mse),
        }
    )


def _write_features(
    spark: SparkSession, input_dir: str, folder: str, as_of: date
) -> None:
    history, training_cohort, scoring_cohort = read_history(
        spark, input_dir, TRAINING_COHORT, SCORING_COHORT
    )
    history = history.with_stored_usage(TRAIN_FOREST.columns)

    def write_training_features() -> None:
        """Write both training tables as projections of one DataFrame, so the inputs are parsed and joined once."""
        tables = TRAIN_ENCODED, TRAIN_FOREST
        combined_table = replace(
            TRAIN_FOREST,
            columns=tuple(
                dict.fromkeys(name for table in tables for name in table.columns)
            ),
        )
        df = materialize(combined_table.build(history, training_cohort, as_of))
        write_tasks = (
            partial(
                write_csv_shards, df.select(*table.columns), f"{folder}/{table.name}"
            )
            for table in tables
        )
        run_concurrently(spark, write_tasks)

    def write_scoring_features() -> None:
        write_csv_shards(
            SCORE_ENCODED.build(history, scoring_cohort, as_of),
            f"{folder}/{SCORE_ENCODED.name}",
        )

    run_concurrently(spark, [write_training_features, write_scoring_features])


def _train_lasso(spark: SparkSession, folder: str) -> Row:
    normalize_stored(spark, f"{folder}/{TRAIN_ENCODED.name}", folder, single_file=False)
    return lasso_cv_stored(
        spark, f"{folder}/normalize_stored/normalized.csv", folder
    ).first()


def _train_forest(spark: SparkSession, folder: str, settings: ForestSettings) -> Row:
    predictions = forest_fit_stored(
        spark, f"{folder}/{TRAIN_FOREST.name}", folder, settings
    )
    return compute_error_metrics(predictions, col("prediction")).first()


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    normalizer = Normalizer.load(spark, f"{folder}/normalize_stored/normalizer.json")
    features = read_features(spark, f"{folder}/{SCORE_ENCODED.name}").select(
        KEY, *ENCODED_PREDICTORS
    )
    write_csv_shards(normalizer.transform(features), f"{folder}/score_normalized")
    model = LassoModel.load(spark, f"{folder}/lasso_cv_stored/best_fit.json")
    return read_features(spark, f"{folder}/score_normalized").select(
        KEY, model.probability().alias(LABEL)
    )
