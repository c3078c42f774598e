"""End-to-end pipeline from raw tables to scores, with checkpointed stages that are skipped on restart."""

import json
from collections.abc import Callable
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, count_distinct, lit, xxhash64

from churnloom.features.normalized import (
    ENCODED_PREDICTORS,
    fit_normalizer,
    build_model_inputs,
)
from churnloom.features.tables import (
    SCORE_ENCODED,
    TRAIN_ENCODED,
    History,
    read_history,
)
from churnloom.functions.dates import AS_OF
from churnloom.models.lasso import LassoModel, cross_validate, training_rows
from churnloom.operators.audit import require_unique_keys
from churnloom.operators.scaling import Normalizer
from churnloom.schemas import (
    KEY,
    LABEL,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USER_LOGS,
)
from churnloom.session import run_concurrently
from churnloom.sources.tables import locate, read_table
from churnloom.storage import files
from churnloom.storage.workspace import get_job_folder, store

Check = Callable[[str, DataFrame], None]


def churn_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    *,
    check: Check | None = None,
) -> DataFrame:
    """Run the pipeline from raw tables to scores, reusing stages that an earlier run finished.

    Each stage writes its output to ``rows`` in its own folder, where downstream stages read it. ``check`` receives
    the stage's name and stored output, and can abort the run by raising. The completion marker is written only after
    the check passes, and is valid only for the same input files and as-of date. Rerunning a stage also reruns all
    later stages.

    Returns one row per stage, summarizing its stored output.
    """
    run = _StagedRun(
        spark, input_dir, get_job_folder(spark, output_dir, "churn_run"), as_of
    )
    reports, reused = [], True
    for stage_no, stage in enumerate(run.stages, start=1):
        stage_name = stage.__name__
        reused = reused and run.is_finished(stage_name)
        if not reused:
            run.execute(stage_name, stage, check)
        output = run.rows(stage_name)
        reports.append(
            output.agg(
                lit(stage_name).alias("stage"),
                lit(stage_no).alias("stage_no"),
                count("*").alias("row_count"),
                (
                    count_distinct(KEY)
                    if KEY in output.columns
                    else lit(None).cast("bigint")
                ).alias("subscribers"),
                lit(reused).alias("reused"),
            )
        )
    return reduce(DataFrame.union, reports)


class _StagedRun:
    """A pipeline run in one output folder. The constructor validates input columns and keys before any write."""

    def __init__(self, spark: SparkSession, input_dir: str, folder: str, as_of: date):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.raw_history, self.training, self.scoring = read_history(
            spark, input_dir, TRAINING_COHORT, SCORING_COHORT
        )
        keyed_tables = {
            TRAINING_COHORT.name: self.training,
            SCORING_COHORT.name: self.scoring,
            MEMBERS.name: read_table(spark, input_dir, MEMBERS),
        }
        self.inputs, _ = run_concurrently(
            spark,
            [
                lambda: _fingerprint_inputs(spark, input_dir),
                lambda: require_unique_keys(keyed_tables, KEY),
            ],
        )
        self.stages = (
            self.train_encoded,
            self.normalize_train,
            self.score_encoded,
            self.normalize_score_as_trained,
            self.lasso_cv_curve,
            self.score_cohort,
        )
        self._stored: dict[str, DataFrame] = {}

    def train_encoded(self) -> DataFrame:
        return TRAIN_ENCODED.build(self.history, self.training, self.as_of)

    def normalize_train(self) -> DataFrame:
        features = self.rows("train_encoded")
        normalizer = fit_normalizer(features)
        normalizer.save(self.spark, f"{self.folder}/normalize_train/normalizer.json")
        return build_model_inputs(features, normalizer)

    def score_encoded(self) -> DataFrame:
        return SCORE_ENCODED.build(self.history, self.scoring, self.as_of)

    def normalize_score_as_trained(self) -> DataFrame:
        normalizer = Normalizer.load(
            self.spark, f"{self.folder}/normalize_train/normalizer.json"
        )
        return build_model_inputs(
            self.rows("score_encoded").select(KEY, *ENCODED_PREDICTORS), normalizer
        )

    def lasso_cv_curve(self) -> DataFrame:
        cv_result = cross_validate(training_rows(self.rows("normalize_train")))
        cv_result.best.save(self.spark, f"{self.folder}/lasso_cv_curve/best_fit.json")
        return cv_result.curve(self.spark)

    def score_cohort(self) -> DataFrame:
        model = LassoModel.load(
            self.spark, f"{self.folder}/lasso_cv_curve/best_fit.json"
        )
        score_columns = model.probability().alias(LABEL), lit(model.penalty).alias(
            "penalty"
        )
        return self.rows("normalize_score_as_trained").select(KEY, *score_columns)

    @cached_property
    def history(self) -> History:
        return self.raw_history.with_stored_usage(TRAIN_ENCODED.columns)

    def rows(self, stage: str) -> DataFrame:
        if stage not in self._stored:
            self._stored[stage] = self.spark.read.parquet(f"{self.folder}/{stage}/rows")
        return self._stored[stage]

    def is_finished(self, stage: str) -> bool:
        path = self._status_path(stage)
        return files.exists(self.spark, path) and files.read_text(
            self.spark, path
        ) == self._finished_mark(stage)

    def execute(
        self, stage: str, compute: Callable[[], DataFrame], check: Check | None
    ) -> None:
        files.write_text(
            self.spark, self._status_path(stage), json.dumps({"state": "started"})
        )
        self._stored[stage] = store(compute(), f"{self.folder}/{stage}/rows")
        if check:
            check(stage, self._stored[stage])
        files.write_text(
            self.spark, self._status_path(stage), self._finished_mark(stage)
        )

    def _status_path(self, stage: str) -> str:
        return f"{self.folder}/{stage}/status.json"

    def _finished_mark(self, stage: str) -> str:
        """Build the completion marker. It includes the output size, so missing files invalidate the stage."""
        size_bytes = files.get_total_bytes(self.spark, f"{self.folder}/{stage}/rows")
        return json.dumps(
            {
                "state": "finished",
                "as_of": str(self.as_of),
                "inputs": self.inputs,
                "bytes": size_bytes,
            }
        )


def _fingerprint_inputs(spark: SparkSession, input_dir: str) -> int:
    """Hash the names, sizes and modification times of all input files."""
    tables = (TRAINING_COHORT, SCORING_COHORT, MEMBERS, PAYMENTS, USER_LOGS)
    input_files = files.list_data_files(
        spark, [locate(spark, input_dir, table) for table in tables]
    )
    return input_files.agg(bit_xor(xxhash64(*input_files.columns))).first()[0]
