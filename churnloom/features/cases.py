"""Training data preparation and predictor selection for the random forest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from churnloom.features.profile import UNKNOWN
from churnloom.operators.joins import join_lookup
from churnloom.operators.profiling import count_category_levels, get_numeric_columns
from churnloom.schemas import KEY, LABEL

FOREST_PREDICTORS = (
    "bd",
    "gender",
    "months_since_reg",
    "days_since_last_trans",
    "payment_plan_days",
    "actual_amount_paid",
    "lcount",
    "num_985",
    "num_unq",
    "total_secs",
)


@dataclass(frozen=True)
class Formula:
    """Label and predictor columns for a random forest.

    ``predictors`` are numeric unless listed in ``categories``, which are unordered categorical columns (strings or
    codes). Categorical columns do not need to be repeated in ``predictors``.
    """

    label: str = LABEL
    predictors: Sequence[str] = FOREST_PREDICTORS
    categories: Sequence[str] = ("gender",)

    def __post_init__(self) -> None:
        if not self.terms or {self.label, KEY} & set(self.terms):
            raise ValueError(
                "A formula needs predictors, and neither the label nor the key can be one"
            )

    @property
    def terms(self) -> list[str]:
        return list(dict.fromkeys((*self.predictors, *self.categories)))

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.terms if name not in self.categories]


DEFAULT_FORMULA = Formula()

CHANNEL_AND_METHOD_FORMULA = Formula(
    predictors=(
        "bd",
        "gender",
        "registered_via",
        "months_since_reg",
        "days_since_last_trans",
        "payment_plan_days",
        "actual_amount_paid",
        "payment_method_id",
        "lcount",
        "num_985",
        "num_unq",
        "total_secs",
    ),
    categories=("gender", "registered_via", "payment_method_id"),
)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1."""
    return df.filter(col(LABEL).isin(0, 1))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with missing values. Non-nullable columns are skipped to avoid computing them just for the check."""
    return df.dropna(subset=[field.name for field in df.schema if field.nullable])


def select_complete_cases(
    features: DataFrame,
    predictors: Sequence[str] = FOREST_PREDICTORS,
    label_col: str = LABEL,
) -> DataFrame:
    """Select rows with a label and all predictors. A null or empty gender is kept as the ``UNKNOWN`` category."""
    gender = when(col("gender") != "", col("gender")).otherwise(UNKNOWN).alias("gender")
    selected = features.select(
        KEY, label_col, *(gender if name == "gender" else name for name in predictors)
    )
    return drop_null_rows(filter_labelled(selected) if label_col == LABEL else selected)


def build_design_matrix(
    df: DataFrame, label_col: str = LABEL, predictors: Sequence[str] = FOREST_PREDICTORS
) -> DataFrame:
    """Return the key, followed by the label and predictors cast to double.

    String predictors are ordinal-encoded as ``<name>_level``, in sorted order of their distinct values.
    """
    numeric_cols = get_numeric_columns(df)
    feature_names = [
        name if name in numeric_cols else f"{name}_level" for name in predictors
    ]
    encoded = df
    for name in predictors:
        if name not in numeric_cols:
            levels = (
                count_category_levels(df, [name])
                .select("level", "level_no")
                .toDF(name, f"{name}_level")
            )
            encoded = join_lookup(encoded, levels, name)
    feature_cols = (col(name).cast("double") for name in feature_names)
    return encoded.select(
        KEY, col(label_col).cast("double").alias("label"), *feature_cols
    )
