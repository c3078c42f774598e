"""Streaming job that scores subscribers as they arrive."""

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.tables import TRAIN_ENCODED, History, with_scoring_features
from churnloom.functions.dates import AS_OF
from churnloom.models.scorer import DEFAULT_PENALTY, ChurnScorer
from churnloom.operators.joins import left_join_all, outer_join_all
from churnloom.schemas import (
    KEY,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USER_LOGS,
)
from churnloom.session import run_concurrently
from churnloom.sources.hashed_table import HashedTable
from churnloom.sources.tables import read_tables
from churnloom.storage import files
from churnloom.storage.workspace import get_job_folder, materialize
from churnloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batches,
    read_stream,
    run_streams,
    store_batch,
)


def stream_score_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    penalty: float = DEFAULT_PENALTY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append a churn probability to ``scores`` for each subscriber who joins the scoring cohort.

    The first run saves ``model.json`` and the features of every known subscriber. Micro-batches and later runs reuse
    them, so they never read the raw history and always score consistently. A run with a different ``as_of`` or
    ``penalty`` raises ``ValueError``. Each batch reads only the feature partitions that contain its subscribers.
    """
    folder = get_job_folder(spark, output_dir, "stream_score_cohort")
    run_params = {"as_of": str(as_of), "penalty": penalty}
    if not files.exists(spark, f"{folder}/prepared.json"):
        manifest = {
            "asked": run_params,
            "features": asdict(
                _prepare_scoring_features(spark, input_dir, folder, as_of, penalty)
            ),
        }
        files.write_text(spark, f"{folder}/prepared.json", json.dumps(manifest))
    manifest = json.loads(files.read_text(spark, f"{folder}/prepared.json"))
    if manifest["asked"] != run_params:
        raise ValueError(
            f"{folder} was prepared with {manifest['asked']}; use another output folder for {run_params}"
        )
    scorer = ChurnScorer.load(spark, f"{folder}/model.json")
    feature_table = HashedTable(**manifest["features"])
    all_features_df = feature_table.open(spark)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_scoring_features(
            left_join_all(
                batch_df, KEY, feature_table.candidates(all_features_df, batch_df)
            ),
            as_of,
        )
        store_batch(scorer.score(features_df, KEY), f"{folder}/scores", batch_id)

    stream_df = read_stream(spark, input_dir, SCORING_COHORT, pace).select(KEY)
    run_streams(
        spark, folder, pace, {"scores": stream_df.writeStream.foreachBatch(score_batch)}
    )
    return read_batches(spark, f"{folder}/scores", f"{KEY} string, probability double")


def _prepare_scoring_features(
    spark: SparkSession, input_dir: str, folder: str, as_of: date, penalty: float
) -> HashedTable:
    training_df, *history_dfs = read_tables(
        spark, input_dir, TRAINING_COHORT, MEMBERS, PAYMENTS, USER_LOGS
    )
    history = History.of(*history_dfs).with_stored_usage(TRAIN_ENCODED.columns)
    all_features_df = outer_join_all(KEY, *history.blocks())
    scorer, feature_table = run_concurrently(
        spark,
        [
            lambda: ChurnScorer.fit(
                materialize(TRAIN_ENCODED.build(history, training_df, as_of)), penalty
            ),
            lambda: HashedTable.write(
                all_features_df,
                files.ManagedFolder(spark, folder, "features").path,
                KEY,
            ),
        ],
    )
    scorer.save(spark, f"{folder}/model.json")
    return feature_table
