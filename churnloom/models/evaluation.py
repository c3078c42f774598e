"""Evaluation of predicted churn probabilities against observed labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from churnloom.features.cases import filter_labelled
from churnloom.functions.barrier import optimization_barrier
from churnloom.functions.cleaning import clamp
from churnloom.functions.statistics import log_loss, squared_error
from churnloom.operators.profiling import aggregate_per_name
from churnloom.operators.ranking import quantile_summary, with_running_sums
from churnloom.schemas import KEY, LABEL
from churnloom.storage.workspace import materialize

CALIBRATION_BINS = 10


def compute_error_metrics(scored_df: DataFrame, probability: Column) -> DataFrame:
    """Return a single row with the row count, mean log loss and mean squared error."""
    predictions_df = scored_df.select(
        LABEL, optimization_barrier(probability).alias("_probability")
    )
    label = col(LABEL)
    prediction = col("_probability")
    return predictions_df.agg(
        count("*").alias("row_count"),
        avg(log_loss(label, prediction)).alias("log_loss"),
        avg(squared_error(label, prediction)).alias("mse"),
    )


def summarize_probabilities(
    scored_df: DataFrame, group_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``count``, min, max, mean and exact quartiles of ``probability`` per group."""
    summary_df = quantile_summary(
        scored_df,
        group_col,
        "probability",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        weight,
    )
    statistics = (
        col(name).alias(f"p_{name}")
        for name in ("min", "q1", "median", "mean", "q3", "max")
    )
    return summary_df.select(group_col, "count", *statistics)


def compute_calibration(
    scored_df: DataFrame, bands: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed churn in equal-width ``probability`` bins, including empty bins."""
    band = (
        clamp(floor(col("probability") * bands), 0, bands - 1).cast("int").alias("band")
    )
    predictions_df = scored_df.withColumn(
        "probability", optimization_barrier(col("probability"))
    )
    band_stats_df = predictions_df.groupBy(band).agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("churned"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("churn_rate"),
    )
    all_bands_df = scored_df.sparkSession.range(bands, numPartitions=1).select(
        col("id").cast("int").alias("band")
    )
    return all_bands_df.join(band_stats_df, "band", "left").fillna(
        0, ["row_count", "churned"]
    )


def compute_threshold_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves and the exact ROC AUC.

    Each distinct ``probability`` is an inclusive threshold. Equal probabilities are aggregated before sorting, and
    cumulative sums are computed over sorted ranges.
    """
    label = col(LABEL)
    label_counts = count_if(label == 1).alias("churned"), count_if(label == 0).alias(
        "stayed"
    )
    thresholds_df = scored_df.groupBy(col("probability").alias("threshold")).agg(
        *label_counts
    )
    thresholds_df = thresholds_df.withColumns({"curve": lit(0), "steps": lit(1)})
    cumulative_df = materialize(
        with_running_sums(
            thresholds_df, "curve", [desc("threshold")], ["steps", "churned", "stayed"]
        )
    )

    true_positives, false_positives = (
        col(f"{name}_before") + col(name) for name in ("churned", "stayed")
    )
    midpoint_tpr = try_divide(true_positives - col("churned") / 2, "churned_total")
    auc = cumulative_df.agg(
        F.sum(midpoint_tpr * try_divide("stayed", "stayed_total"))
    ).first()[0]
    return cumulative_df.select(
        (col("steps_before") + 1).alias("threshold_rank"),
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
        try_divide(true_positives, "churned_total").alias("recall"),
        try_divide(false_positives, "stayed_total").alias("false_positive_rate"),
        lit(auc).cast("double").alias("auc"),
    )


def compute_segment_churn(subscribers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group labelled subscribers by ``columns`` and compute their count, churn count and churn ``probability``."""
    return (
        filter_labelled(subscribers)
        .groupBy(*columns)
        .agg(
            count("*").alias("subscribers"),
            F.sum(LABEL).alias("churned"),
            avg(LABEL).alias("probability"),
        )
    )


def compute_baseline_losses(segments: DataFrame) -> DataFrame:
    """Compute the log loss of three baselines: no churn, the overall churn rate and the per-segment churn rate.

    Each baseline is constant within a segment, so the counts from ``compute_segment_churn`` are sufficient.
    """
    total = F.sum("subscribers")
    segment_rate = col("probability")
    overall_rate = F.sum("churned") / total
    losses = {
        "zero": log_loss(overall_rate, lit(0.0)),
        "overall": log_loss(overall_rate, overall_rate),
        "segment": F.sum(col("subscribers") * log_loss(segment_rate, segment_rate))
        / total,
    }
    metrics = {
        name: {"subscribers": coalesce(total, lit(0)), "log_loss": loss}
        for name, loss in losses.items()
    }
    return aggregate_per_name(segments, metrics, label="scorer")


def compute_churn_by_level(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the churn rate per value of the given integer columns, counting a subscriber once per distinct value."""
    # Unlike unpivot, a generator preserves the partitioning by subscriber, so deduplication needs no shuffle.
    entries = array(
        *(
            struct(lit(name).alias("column_name"), col(name).alias("value"))
            for name in columns
        )
    )
    return (
        filter_labelled(features)
        .select(KEY, LABEL, inline(entries))
        .distinct()
        .groupBy(
            "column_name",
            coalesce(col("value").cast("string"), lit("missing")).alias("level"),
        )
        .agg(
            count("*").alias("subscribers"),
            F.sum(LABEL).alias("churned"),
            avg(LABEL).alias("churn_rate"),
        )
    )
