"""Normalization of encoded feature tables for the lasso model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnloom.features.tables import FLAGS, TRAIN_ENCODED
from churnloom.operators.profiling import get_numeric_columns
from churnloom.operators.scaling import CLIP_DEVIATIONS, Normalizer
from churnloom.schemas import KEY, LABEL

ENCODED_PREDICTORS = tuple(
    name for name in TRAIN_ENCODED.columns if name not in (KEY, LABEL)
)

# Encoded features with no default value. They are null for subscribers without payments or usage.
NULLABLE_PREDICTORS = (
    "payment_plan_days",
    "actual_amount_paid",
    "num_unq",
    "total_secs",
)


def get_predictor_columns(features: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the key and label."""
    return get_numeric_columns(features, excluding=(KEY, LABEL))


def fit_normalizer(
    features: DataFrame, clip_stddevs: float | None = CLIP_DEVIATIONS
) -> Normalizer:
    """Fit a normalizer on the predictors inferred to be continuous, skipping known flag columns."""
    return Normalizer.fit(
        features,
        [name for name in get_predictor_columns(features) if name not in FLAGS],
        clip_stddevs,
    )


def build_model_inputs(features: DataFrame, normalizer: Normalizer) -> DataFrame:
    """Normalize the features, producing a schema that does not depend on the data values."""
    unscaled_cols = {
        name: col(name).cast("double")
        for name, dtype in features.dtypes
        if dtype == "bigint"
        and name in ENCODED_PREDICTORS
        and name not in normalizer.scales
    }
    nullable_cols = [name for name in NULLABLE_PREDICTORS if name in features.columns]
    return normalizer.transform(features.withColumns(unscaled_cols), nullable_cols)
