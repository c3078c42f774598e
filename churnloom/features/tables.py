"""Feature table definitions. Each is a projection of the same wide rows; Spark prunes the unused columns."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lit

from churnloom.features.activity import USAGE_ACTIVITY
from churnloom.features.payments import (
    PAYMENT_ORDER_COLUMNS,
    select_current_payments,
    recency_features,
    with_latest_payments,
    with_payment_features,
)
from churnloom.features.profile import with_profile_features
from churnloom.functions.cleaning import clean_age
from churnloom.functions.dates import AS_OF, decode_date
from churnloom.operators.joins import (
    left_join_all,
    outer_join_all,
    prefilter_by_subjects,
)
from churnloom.operators.latest import get_max_row_per_key
from churnloom.schemas import (
    KEY,
    LABEL,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USAGE_MEASURES,
    USER_LOGS,
    Table,
)
from churnloom.sources.csv_files import read_csv, cast_columns, replace_nan_with_null
from churnloom.sources.tables import is_csv, read_tables
from churnloom.storage.workspace import materialize

GENDER_FLAGS = ("gen_male", "gen_female", "gen_unk")
FLAGS = (*GENDER_FLAGS, "reg_via_unk")
PAYMENT_FEATURES = ("days_since_last_trans", "payment_plan_days", "actual_amount_paid")
USAGE_FEATURES = ("lcount", "num_unq", "total_secs")


@dataclass(frozen=True)
class History:
    """Source data for subscriber features: profiles, payments and aggregated usage."""

    members: DataFrame
    payments: DataFrame
    usage: DataFrame

    @classmethod
    def of(cls, members: DataFrame, payments: DataFrame, logs: DataFrame) -> "History":
        return cls(members, payments, USAGE_ACTIVITY.summarize(logs))

    def with_stored_usage(self, columns: Sequence[str]) -> "History":
        """Materialize the usage aggregates needed for ``columns``, so multiple tables share one scan of the logs."""
        measures = [name for name in USAGE_ACTIVITY.measures if name in columns]
        return replace(
            self,
            usage=materialize(self.usage.select(KEY, USAGE_ACTIVITY.count, *measures)),
        )

    def blocks(self) -> list[DataFrame]:
        """Return the scoring inputs (profiles, usage and current payments), each with one row per subscriber."""
        return [
            self.members,
            self.usage,
            select_current_payments(self.payments.select(KEY, *PAYMENT_ORDER_COLUMNS)),
        ]

    def training_rows(self, cohort: DataFrame, as_of: date = AS_OF) -> DataFrame:
        """Build all features, with one row per payment on each subscriber's latest transaction date."""
        joined = with_latest_payments(
            left_join_all(cohort, KEY, self.members, self.usage), self.payments
        )
        return with_payment_features(with_subscriber_features(joined, as_of), as_of)

    def scoring_rows(self, cohort: DataFrame, as_of: date = AS_OF) -> DataFrame:
        """Build the model input features, with exactly one row per subscriber."""
        return with_scoring_features(left_join_all(cohort, KEY, *self.blocks()), as_of)

    def wide_scoring_rows(self, cohort: DataFrame, as_of: date = AS_OF) -> DataFrame:
        """Build all features, with exactly one row per subscriber."""
        joined = left_join_all(
            cohort,
            KEY,
            self.members,
            self.usage,
            select_current_payments(self.payments),
        )
        return with_payment_features(with_subscriber_features(joined, as_of), as_of)


def with_subscriber_features(df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Derive features from the profile and usage summary columns, either of which may be all null."""
    return with_profile_features(df, as_of).withColumn(
        USAGE_ACTIVITY.capped_count, USAGE_ACTIVITY.capped_count_column()
    )


def with_scoring_features(df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Derive the model input features from the columns of ``History.blocks``."""
    return with_subscriber_features(df, as_of).withColumns(recency_features(as_of))


def deduplicate_tied_payments(features: DataFrame) -> DataFrame:
    """Keep each subscriber's current payment row. Assumes their rows differ only in payments tied on date."""
    return get_max_row_per_key(features, KEY, PAYMENT_ORDER_COLUMNS[1:])


def with_narrow_features(df: DataFrame) -> DataFrame:
    """Derive the narrow scoring features relative to each row's ``as_of`` date."""
    days_since_payment = datediff("as_of", decode_date(col("transaction_date")))
    return df.withColumns(
        {
            "bd": clean_age(col("bd")),
            "days_since_last_trans": coalesce(days_since_payment, lit(0)).cast(
                "bigint"
            ),
            USAGE_ACTIVITY.capped_count: USAGE_ACTIVITY.capped_count_column(),
        }
    )


def read_history(
    spark: SparkSession, input_dir: str, *cohorts: Table
) -> tuple[History, *tuple[DataFrame, ...]]:
    """Read ``input_dir`` and return the history prefiltered for ``cohorts``, followed by the cohort DataFrames."""
    members, payments, logs, *cohort_dfs = read_tables(
        spark, input_dir, MEMBERS, PAYMENTS, USER_LOGS, *cohorts
    )
    return (
        History.of(*prefilter_by_subjects([members, payments, logs], cohort_dfs, KEY)),
        *cohort_dfs,
    )


def build_training_and_scoring_features(
    spark: SparkSession, input_dir: str, columns: Sequence[str], as_of: date = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Build the given feature columns for both cohorts, materialized for reuse. The scoring rows have no label.

    The cohorts overlap, so their features are built together in a single pass over the history.
    """
    history, training, scoring = read_history(
        spark, input_dir, TRAINING_COHORT, SCORING_COHORT
    )
    combined_cohort = outer_join_all(
        KEY,
        training.withColumn("_trains", lit(True)),
        scoring.selectExpr(KEY, "true AS _scores"),
    )
    features = materialize(
        history.training_rows(combined_cohort, as_of).select(
            *columns, "_trains", "_scores"
        )
    )
    scoring_features = features.filter("_scores").select(*columns).drop(LABEL)
    return features.filter("_trains").select(*columns), deduplicate_tied_payments(
        scoring_features
    )


@dataclass(frozen=True)
class FeatureTable:
    """A feature table's cohort and columns. Training tables keep tied latest payments; scoring tables keep one."""

    name: str
    cohort: Table
    columns: tuple[str, ...]
    keeps_ties: bool

    def build(
        self, history: History, cohort: DataFrame, as_of: date = AS_OF
    ) -> DataFrame:
        build_rows = history.training_rows if self.keeps_ties else history.scoring_rows
        return build_rows(cohort, as_of).select(*self.columns)

    def from_folder(
        self, spark: SparkSession, input_dir: str, as_of: date = AS_OF
    ) -> DataFrame:
        return self.build(*read_history(spark, input_dir, self.cohort), as_of)

    def stored(
        self, spark: SparkSession, input_dir: str, as_of: date = AS_OF
    ) -> DataFrame:
        """Build and materialize the table for jobs that read it multiple times."""
        return materialize(self.from_folder(spark, input_dir, as_of))


TRAIN_FOREST = FeatureTable(
    "train_forest",
    TRAINING_COHORT,
    (
        KEY,
        LABEL,
        "bd",
        "gender",
        "months_since_reg",
        "registered_via",
        "days_since_last_trans",
        "payment_plan_days",
        "is_auto_renew",
        "is_cancel",
        "actual_amount_paid",
        "payment_method_id",
        "texpdate",
        "days2texp",
        "lcount",
        *USAGE_MEASURES,
    ),
    keeps_ties=True,
)

TRAIN_ENCODED = FeatureTable(
    "train_encoded",
    TRAINING_COHORT,
    (
        KEY,
        LABEL,
        "bd",
        *GENDER_FLAGS,
        "months_since_reg",
        *PAYMENT_FEATURES,
        *USAGE_FEATURES,
    ),
    keeps_ties=True,
)

SCORE_ENCODED = FeatureTable(
    "score_encoded",
    SCORING_COHORT,
    (
        KEY,
        LABEL,
        "bd",
        *GENDER_FLAGS,
        "months_since_reg",
        "reg_via_unk",
        *PAYMENT_FEATURES,
        *USAGE_FEATURES,
    ),
    keeps_ties=False,
)

SCORE_MINIMAL = FeatureTable(
    "score_minimal",
    SCORING_COHORT,
    (KEY, "bd", *PAYMENT_FEATURES, *USAGE_FEATURES),
    keeps_ties=False,
)

FEATURE_TABLES = (TRAIN_FOREST, TRAIN_ENCODED, SCORE_ENCODED, SCORE_MINIMAL)

# Column types for feature tables read from CSV. Unlisted columns are measures and are cast to double.
_NON_MEASURE_TYPES = {
    KEY: "string",
    LABEL: "bigint",
    "gender": "string",
    "texpdate": "date",
    "registered_via": "bigint",
    "payment_method_id": "bigint",
    **dict.fromkeys(FLAGS, "int"),
}


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw or normalized feature table from Parquet, or from CSV with an optional row index."""
    if not is_csv(spark, path):
        return replace_nan_with_null(spark.read.parquet(path))
    raw_df = read_csv(spark, path, types={})
    return replace_nan_with_null(
        cast_columns(
            raw_df,
            {name: _NON_MEASURE_TYPES.get(name, "double") for name in raw_df.columns},
        )
    )
