"""Scoring pipeline that bundles a lasso model with the normalizer used to train it."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.normalized import (
    fit_normalizer,
    build_model_inputs,
    get_predictor_columns,
)
from churnloom.models.lasso import LassoModel, cross_validate, fit_lasso, training_rows
from churnloom.operators.scaling import Normalizer
from churnloom.storage import files

# Penalty used when retraining without cross-validation.
DEFAULT_PENALTY = 0.001


@dataclass(frozen=True)
class ChurnScorer:
    """Predicts churn probabilities from encoded features.

    Scoring is a stateless projection that computes no statistics over its input. It supports streaming DataFrames,
    and a subscriber's probability is independent of the other rows being scored.
    """

    predictors: list[str]
    normalizer: Normalizer
    model: LassoModel

    @classmethod
    def fit(cls, features: DataFrame, penalty: float | None = None) -> "ChurnScorer":
        """Train on a stored or cached feature table, selecting ``penalty`` by cross-validation if it is not given."""
        normalizer = fit_normalizer(features)
        train_df = training_rows(build_model_inputs(features, normalizer))
        model = (
            cross_validate(train_df).best
            if penalty is None
            else fit_lasso(train_df, penalty)
        )
        return cls(get_predictor_columns(features), normalizer, model)

    def score(self, features: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, which must not be predictors, and each row's churn ``probability``."""
        available = get_predictor_columns(features)
        missing = [name for name in self.predictors if name not in available]
        if missing:
            raise ValueError(
                f"The rows to score lack the numeric training predictors {', '.join(missing)}"
            )
        return build_model_inputs(features, self.normalizer).select(
            *passthrough_cols, self.model.probability().alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the normalizer and model in a single JSON file so that they stay in sync."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnScorer":
        payload = json.loads(files.read_text(spark, path))
        return cls(
            payload["predictors"],
            Normalizer.from_dict(payload["normalizer"]),
            LassoModel(**payload["model"]),
        )
