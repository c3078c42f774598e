"""Feature importance for random forests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from churnloom.features.cases import Formula
from churnloom.functions.statistics import squared_error
from churnloom.models.folds import train_test_split
from churnloom.models.forest import (
    ChurnForest,
    ForestSettings,
    TooFewCases,
    stored_nodes,
    task_count,
)
from churnloom.operators.row_identity import ROW_ID, with_donor
from churnloom.storage.workspace import create_local_dataframe

_IMPORTANCE_SCHEMA = "predictor string, base_mse double, shuffled_mse double, mse_increase double, importance_rank int"


def impurity_importance(spark: SparkSession, model_dir: str) -> DataFrame:
    """Compute each predictor's fraction of the total squared error reduction across a saved forest's splits."""
    formula, nodes = stored_nodes(spark, model_dir)
    sample_count = col("impurityStats")[0]
    splits = nodes.filter(col("leftChild") >= 0).groupBy("split.featureIndex")
    gains = dict(splits.agg(F.sum(col("gain") * sample_count)).collect())
    importances = {
        name: gains.get(i, 0.0) / (sum(gains.values()) or 1)
        for i, name in enumerate(formula.terms)
    }
    ranked_rows = (
        (name, importances[name], rank)
        for name, rank in _rank_predictors(importances).items()
    )
    return create_local_dataframe(
        spark, ranked_rows, "predictor string, importance double, importance_rank int"
    )


def held_out_importance(
    df: DataFrame, settings: ForestSettings, formula: Formula
) -> DataFrame:
    """Fit a forest on the training split and compute ``permutation_importance`` on the test split.

    The metrics are null if either split has too few rows.
    """
    train_df, test_df = train_test_split(df)
    try:
        return permutation_importance(
            ChurnForest.fit(train_df, settings, formula), test_df, settings.seed
        )
    except TooFewCases:
        return create_local_dataframe(
            df.sparkSession,
            ((name, None, None, None, None) for name in formula.terms),
            _IMPORTANCE_SCHEMA,
        )


def permutation_importance(
    forest: ChurnForest, test_df: DataFrame, seed: int = 1
) -> DataFrame:
    """Compute the increase in MSE when each predictor is permuted.

    ``test_df`` must be stored or cached and contain only complete cases. All predictors share one permutation. In a
    single pass, each row is scored unchanged, and once per predictor with that value taken from its donor row.
    """
    row_count = test_df.count()
    if not row_count:
        raise TooFewCases("Permutation importance needs at least one held-out row")
    encoding = forest.encoding
    formula = forest.encoding.formula
    variants = range(1 + len(formula.terms))
    num_tasks = task_count(row_count * len(variants))
    encoded_df = encoding.identified(test_df, num_tasks).select(
        ROW_ID, formula.label, *encoding.values.values()
    )
    predictions_df = forest.predict_swapped(
        with_donor(encoded_df, encoding.inputs, row_count, num_tasks, seed)
    )
    errors = (
        squared_error(col(formula.label), col("predictions")[variant])
        for variant in variants
    )
    base_mse, *permuted_mses = predictions_df.agg(*map(avg, errors)).first()

    mse = dict(zip(formula.terms, permuted_mses))
    mse_increase = {name: mse[name] - base_mse for name in mse}
    ranked_rows = (
        (name, base_mse, mse[name], mse_increase[name], rank)
        for name, rank in _rank_predictors(mse_increase).items()
    )
    return create_local_dataframe(test_df.sparkSession, ranked_rows, _IMPORTANCE_SCHEMA)


def _rank_predictors(importances: Mapping[str, float]) -> dict[str, int]:
    sorted_names = sorted(importances, key=lambda name: (-importances[name], name))
    return {name: rank for rank, name in enumerate(sorted_names, start=1)}
