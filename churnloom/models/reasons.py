"""Per-feature explanations of lasso predictions."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, posexplode, sort_array, struct

from churnloom.features.tables import GENDER_FLAGS
from churnloom.models.lasso import LassoModel
from churnloom.operators.scaling import missing_flag_name
from churnloom.schemas import KEY


def compute_feature_contributions(
    inputs_df: DataFrame, model: LassoModel, train_df: DataFrame
) -> DataFrame:
    """Compute each feature's contribution to each input row's log-odds, relative to the training mean.

    Indicator columns are attributed to their source feature. Contributions are ranked within each row, which avoids
    a shuffle.
    """
    weights = model.coefficients
    means = train_df.agg(*(avg(name).alias(name) for name in weights)).first()
    base_log_odds = model.intercept + sum(
        weight * means[name] for name, weight in weights.items()
    )
    contributions = {
        feature: sum(
            ((col(name) - means[name]) * weights[name] for name in predictors), lit(0.0)
        )
        for feature, predictors in _group_predictors_by_feature(weights).items()
    }
    entries = (
        struct(
            contribution.isNull().alias("is_null"),
            (-contribution).alias("negated"),
            lit(feature).alias("feature"),
        )
        for feature, contribution in contributions.items()
    )
    ranked_reasons = posexplode(sort_array(array(*entries))).alias("place", "reason")
    return inputs_df.select(
        KEY, model.probability().alias("probability"), ranked_reasons
    ).select(
        KEY,
        "reason.feature",
        (-col("reason.negated")).alias("contribution"),
        (col("place") + 1).alias("reason_rank"),
        lit(base_log_odds).alias("base_log_odds"),
        "probability",
    )


def _group_predictors_by_feature(weights: Mapping[str, float]) -> dict[str, list[str]]:
    flag_to_feature = {
        **{missing_flag_name(name): name for name in weights},
        **dict.fromkeys(GENDER_FLAGS, "gender"),
    }
    predictors_by_feature = defaultdict(list)
    for name in weights:
        predictors_by_feature[flag_to_feature.get(name, name)].append(name)
    return predictors_by_feature
