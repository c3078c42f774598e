"""Jobs that compute churn baselines and evaluate the models against them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, create_map, explode, lit

from churnloom.features.activity import USAGE_ACTIVITY
from churnloom.features.cases import select_complete_cases
from churnloom.features.profile import gender_flags
from churnloom.features.tables import TRAIN_ENCODED, TRAIN_FOREST
from churnloom.functions.dates import AS_OF
from churnloom.models.evaluation import (
    compute_baseline_losses,
    compute_error_metrics,
    summarize_probabilities,
    compute_segment_churn,
)
from churnloom.models.folds import train_test_split
from churnloom.models.forest import USUAL_FOREST, ChurnForest, ForestSettings, arranged
from churnloom.models.scorer import DEFAULT_PENALTY, ChurnScorer
from churnloom.operators.joins import left_join_all, union_with_source
from churnloom.schemas import KEY, LABEL, MEMBERS, TRAINING_COHORT, USER_LOGS
from churnloom.session import run_concurrently
from churnloom.sources.tables import read_tables
from churnloom.storage.workspace import materialize


def log_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the log loss of three baselines any model must beat: no churn, overall rate and segment rate."""
    return compute_baseline_losses(_build_segments(spark, input_dir))


def score_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute min, max, mean and exact quartiles of the segment baseline's probabilities, overall and by outcome."""
    total = col("subscribers")
    churned = col("churned")
    counts = create_map(
        lit("all"), total, lit("churned"), churned, lit("stayed"), total - churned
    )
    groups = _build_segments(spark, input_dir).select(
        "probability", explode(counts).alias("outcome", "size")
    )
    return summarize_probabilities(groups, "outcome", weight="size").withColumnRenamed(
        "count", "subscribers"
    )


def model_comparison(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    penalty: float = DEFAULT_PENALTY,
    settings: ForestSettings = USUAL_FOREST,
) -> DataFrame:
    """Compare the log loss and MSE of the base rate, the lasso and the forest on the same held-out subscribers."""
    complete_cases = materialize(
        select_complete_cases(TRAIN_FOREST.from_folder(spark, input_dir, as_of))
    )
    train_df, test_df = train_test_split(complete_cases.withColumns(gender_flags()))
    (train_count, base_rate), scorer, forest = run_concurrently(
        spark,
        [
            train_df.agg(count("*"), avg(LABEL)).first,
            lambda: ChurnScorer.fit(train_df.select(*TRAIN_ENCODED.columns), penalty),
            lambda: ChurnForest.fit(train_df, settings),
        ],
    )
    metrics_by_model = {
        "base_rate": compute_error_metrics(test_df, lit(base_rate)),
        "lasso": compute_error_metrics(
            scorer.score(test_df, LABEL), col("probability")
        ),
        "forest": compute_error_metrics(
            forest.predict(arranged(test_df)), col("prediction")
        ),
    }
    count_columns = lit(train_count).cast("bigint").alias("train_rows"), col(
        "row_count"
    ).alias("test_rows")
    return union_with_source(metrics_by_model, "model").select(
        "model", *count_columns, "log_loss", "mse"
    )


def _build_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment subscribers by registration channel and capped usage row count, and compute churn per segment."""
    cohort, members, logs = read_tables(
        spark, input_dir, TRAINING_COHORT, MEMBERS, USER_LOGS
    )
    subscribers = left_join_all(
        cohort, KEY, members, USAGE_ACTIVITY.summarize(logs)
    ).withColumn("lcount", USAGE_ACTIVITY.capped_count_column())
    return compute_segment_churn(subscribers, ["registered_via", "lcount"])
