"""Jobs that compute a churn probability for every subscriber in the scoring cohort from the raw tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from churnloom.features.normalized import build_model_inputs
from churnloom.features.profile import channel_name
from churnloom.features.tables import (
    TRAIN_ENCODED,
    read_history,
    build_training_and_scoring_features,
)
from churnloom.functions.dates import AS_OF
from churnloom.models.lasso import training_rows
from churnloom.models.reasons import compute_feature_contributions
from churnloom.models.scorer import DEFAULT_PENALTY, ChurnScorer
from churnloom.operators.ranking import top_per_group
from churnloom.schemas import KEY, LABEL, SCORING_COHORT
from churnloom.sources.csv_files import make_csv_writer
from churnloom.storage.workspace import get_job_folder, store


def score_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Train the lasso with the best cross-validated penalty and score the cohort.

    Writes the scores to ``scores.csv`` (a single file or shards) and to the Parquet table ``scores``, and the model
    to ``model.json``.
    """
    folder = get_job_folder(spark, output_dir, "score_cohort")
    write_csv = make_csv_writer(spark, f"{folder}/scores.csv", single_file)
    training, scoring = build_training_and_scoring_features(
        spark, input_dir, TRAIN_ENCODED.columns, as_of
    )
    scorer = ChurnScorer.fit(training)
    scorer.save(spark, f"{folder}/model.json")
    return _write_scores(scorer, scoring, folder, write_csv)


def score_with_model(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Score the cohort with a ``model.json`` from an earlier job, and write the scores as ``score_cohort`` does."""
    history, cohort = read_history(spark, input_dir, SCORING_COHORT)
    folder = get_job_folder(spark, output_dir, "score_with_model")
    write_csv = make_csv_writer(spark, f"{folder}/scores.csv", single_file)
    return _write_scores(
        ChurnScorer.load(spark, model_path),
        history.scoring_rows(cohort, as_of),
        folder,
        write_csv,
    )


def lasso_refit_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Refit the lasso with the given penalty, save it as ``model.json``, and score the cohort with the saved model."""
    training, scoring = build_training_and_scoring_features(
        spark, input_dir, TRAIN_ENCODED.columns, as_of
    )
    path = f"{get_job_folder(spark, output_dir, 'lasso_refit_score')}/model.json"
    ChurnScorer.fit(training, penalty).save(spark, path)
    return ChurnScorer.load(spark, path).score(scoring, KEY)


def top_churn_risk(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    penalty: float = DEFAULT_PENALTY,
    size: int = 100,
) -> DataFrame:
    """Return the subscribers most likely to churn in each registration channel, for a retention campaign."""
    training, scoring = build_training_and_scoring_features(
        spark, input_dir, (*TRAIN_ENCODED.columns, "registered_via"), as_of
    )
    scorer = ChurnScorer.fit(training.select(*TRAIN_ENCODED.columns), penalty)
    scored = scorer.score(scoring.withColumn("channel", channel_name()), KEY, "channel")
    # Null probabilities rank last, so dropping them afterwards leaves no gaps in the ranking.
    ranked = top_per_group(
        scored, "channel", [desc_nulls_last("probability"), col(KEY)], size, "risk_rank"
    )
    return ranked.dropna(subset="probability").select(
        "channel", "risk_rank", KEY, "probability"
    )


def score_reasons(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute each feature's signed contribution to every subscriber's churn risk, ranked largest first."""
    training, scoring = build_training_and_scoring_features(
        spark, input_dir, TRAIN_ENCODED.columns, as_of
    )
    scorer = ChurnScorer.fit(training, penalty)
    train_inputs, score_inputs = (
        build_model_inputs(features, scorer.normalizer)
        for features in (training, scoring)
    )
    return compute_feature_contributions(
        score_inputs, scorer.model, training_rows(train_inputs)
    )


def _write_scores(
    scorer: ChurnScorer, features: DataFrame, folder: str, write_csv: Callable
) -> DataFrame:
    scores = store(
        scorer.score(features, KEY).withColumnRenamed("probability", LABEL),
        f"{folder}/scores",
    )
    write_csv(scores)
    return scores.withColumn("penalty", lit(scorer.model.penalty))
