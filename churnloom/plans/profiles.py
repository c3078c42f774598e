"""Profiling reports on the feature tables, to guide feature selection and preprocessing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.normalized import ENCODED_PREDICTORS, get_predictor_columns
from churnloom.features.tables import (
    FEATURE_TABLES,
    SCORE_ENCODED,
    TRAIN_ENCODED,
    TRAIN_FOREST,
    read_history,
)
from churnloom.functions.dates import AS_OF
from churnloom.models.evaluation import compute_churn_by_level
from churnloom.operators import profiling
from churnloom.operators.joins import union_with_source
from churnloom.schemas import KEY, SCORING_COHORT, TRAINING_COHORT
from churnloom.storage.workspace import cached, create_local_dataframe

CATEGORIES = ("gender", "registered_via", "payment_method_id")
DISCRETE_FEATURES = (
    "bd",
    "registered_via",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
    "payment_method_id",
    "lcount",
)


def preview(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, size: int = 5
) -> DataFrame:
    """Return the first rows of the encoded scoring table, ordered by key for deterministic output."""
    return SCORE_ENCODED.from_folder(spark, input_dir, as_of).orderBy(KEY).limit(size)


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows, subscribers and columns in the four feature tables, showing the fan-out from tied payments."""
    history, training, scoring = read_history(
        spark, input_dir, TRAINING_COHORT, SCORING_COHORT
    )
    with_ties = history.training_rows(training)
    deduplicated = history.scoring_rows(scoring)
    shapes = {
        table.name: profiling.shape(
            (with_ties if table.keeps_ties else deduplicated).select(*table.columns),
            KEY,
        )
        for table in FEATURE_TABLES
    }
    return union_with_source(shapes).withColumnRenamed("key_count", "subscribers")


def null_counts(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the missing values in each column of the wide training table."""
    features = TRAIN_FOREST.from_folder(spark, input_dir, as_of)
    return profiling.aggregate_per_column(
        features, features.columns, profiling.null_counts
    )


def category_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sorted levels and their frequencies for each categorical column of the wide training table."""
    return profiling.count_category_levels(
        TRAIN_FOREST.from_folder(spark, input_dir), CATEGORIES
    )


def churn_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the churn rate for each value of the discrete features."""
    return compute_churn_by_level(
        TRAIN_FOREST.from_folder(spark, input_dir), DISCRETE_FEATURES
    )


def column_moments(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean and sample standard deviation of each numeric column of the wide training table."""
    features = TRAIN_FOREST.from_folder(spark, input_dir, as_of)
    return profiling.aggregate_per_column(
        features, profiling.get_numeric_columns(features), profiling.moments
    )


def continuous_columns(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which numeric columns of the wide training table the normalizer would scale, and why."""
    features = TRAIN_FOREST.from_folder(spark, input_dir, as_of)
    with cached(features.select(*get_predictor_columns(features))) as predictors:
        profiles = profiling.profile_columns(predictors, predictors.columns)
    return create_local_dataframe(
        spark,
        (
            (
                profile.name,
                profile.over_two_values,
                profile.highest,
                profile.is_continuous,
            )
            for profile in profiles
        ),
        "column_name string, over_two_values boolean, max_value double, is_continuous boolean",
    )


def feature_drift(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each predictor's drift from training to scoring, to show whether separate scaling would mislead."""
    history, training, scoring = read_history(
        spark, input_dir, TRAINING_COHORT, SCORING_COHORT
    )
    train_df = TRAIN_ENCODED.build(history, training, as_of)
    score_df = SCORE_ENCODED.build(history, scoring, as_of)
    return profiling.compute_drift(train_df, score_df, ENCODED_PREDICTORS)
