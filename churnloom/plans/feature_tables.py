"""Jobs that build the feature tables from a cohort, profiles, payments and usage logs.

Each of the four main jobs writes these outputs to its own folder:

- ``table``: the result as Parquet, for downstream jobs;
- ``features`` and ``features.csv``: the result as CSV shards, which retain tied payments, and as a single file;
- ``cohort``, ``members``, ``members.csv``, ``payments_*`` and ``logs_*``: the auxiliary tables, as CSV.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from churnloom.features.activity import (
    PAYMENT_ACTIVITY,
    USAGE_ACTIVITY,
    build_activity_snapshot,
)
from churnloom.features.backfill import build_point_in_time_features
from churnloom.features.payments import with_latest_payments, with_payment_features
from churnloom.features.profile import with_profile_features
from churnloom.features.tables import (
    SCORE_ENCODED,
    SCORE_MINIMAL,
    TRAIN_ENCODED,
    TRAIN_FOREST,
    FeatureTable,
    read_history,
    with_subscriber_features,
    deduplicate_tied_payments,
)
from churnloom.functions.cleaning import SENTINEL
from churnloom.functions.dates import AS_OF
from churnloom.operators.joins import left_join_all
from churnloom.schemas import (
    KEY,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    USAGE_MEASURES,
    USER_LOGS,
)
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import make_csv_writer, write_csv_shards
from churnloom.sources.tables import read_tables
from churnloom.storage.workspace import cached, get_job_folder, store

LAST_FOUR_WEEKS = tuple(AS_OF - timedelta(weeks=weeks) for weeks in (3, 2, 1, 0))

# Tables that are written both as shards and as a single file.
_ALWAYS_SHARDED_TABLES = ("members", "features")


@dataclass(frozen=True)
class ExportOptions:
    """Options for exporting a feature table.

    Disable ``single_files`` to write only shards, since few tools can handle very large files. A folder that contains
    single files from a previous run is then rejected, as they would go stale.
    ``empty_sum`` is the fill value for sums with no input values, which are otherwise null.
    """

    single_files: bool = True
    empty_sum: int | None = None


DEFAULT_EXPORT_OPTIONS = ExportOptions()


def train_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    options: ExportOptions = DEFAULT_EXPORT_OPTIONS,
) -> DataFrame:
    """Write the wide training table: profile, latest payments and usage, with categorical columns unencoded."""
    return _FeatureExporter(TRAIN_FOREST, as_of, options, payment_count_cap=25).run(
        spark, input_dir, output_dir
    )


def train_encoded(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    options: ExportOptions = DEFAULT_EXPORT_OPTIONS,
) -> DataFrame:
    """Write the all-numeric training table for the lasso. Its single CSV file omits the key."""
    exporter = _FeatureExporter(
        TRAIN_ENCODED, as_of, options, payment_count_cap=15, left_out_of_file=(KEY,)
    )
    return exporter.run(spark, input_dir, output_dir)


def score_encoded(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    options: ExportOptions = DEFAULT_EXPORT_OPTIONS,
) -> DataFrame:
    """Write the all-numeric scoring table, with exactly one row per subscriber."""
    return _FeatureExporter(SCORE_ENCODED, as_of, options, payment_count_cap=25).run(
        spark, input_dir, output_dir
    )


def score_minimal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    options: ExportOptions = DEFAULT_EXPORT_OPTIONS,
) -> DataFrame:
    """Write the narrow, unlabelled scoring table, plus snapshots after the profile and payment stages."""
    snapshots = {
        "model_mem": SCORE_MINIMAL.columns[:2],
        "model_trans": SCORE_MINIMAL.columns[:5],
    }
    exporter = _FeatureExporter(
        SCORE_MINIMAL, as_of, options, payment_count_cap=15, snapshots=snapshots
    )
    return exporter.run(spark, input_dir, output_dir)


def fill_missing(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, sentinel: int = SENTINEL
) -> DataFrame:
    """Fill null payment and usage values in the wide training table with a sentinel, as some estimators require."""
    fill_columns = [
        name
        for name in (*PAYMENTS.columns[1:], *USAGE_MEASURES)
        if name in TRAIN_FOREST.columns
    ]
    return TRAIN_FOREST.from_folder(spark, input_dir, as_of).fillna(
        sentinel, fill_columns
    )


def subscriber_snapshot(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return payment and usage aggregates for every known subscriber, regardless of cohort membership."""
    return build_activity_snapshot(
        *read_tables(spark, input_dir, MEMBERS, PAYMENTS, USER_LOGS), as_of
    )


def features_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = LAST_FOUR_WEEKS,
) -> DataFrame:
    """Backfill the narrow scoring table's point-in-time features for ``days``, without leaking future data.

    The table is partitioned by ``as_of``. Each run overwrites and returns only the partitions for its own dates.
    """
    features = build_point_in_time_features(
        *read_tables(spark, input_dir, SCORING_COHORT, MEMBERS, PAYMENTS, USER_LOGS),
        days,
    )
    folder = get_job_folder(spark, output_dir, "features_backfill")
    features.write.option("partitionOverwriteMode", "dynamic").parquet(
        folder, mode="overwrite", partitionBy="as_of"
    )
    return (
        spark.read.schema(features.schema)
        .parquet(folder)
        .filter(col("as_of").isin(*days))
        .select(*features.columns)
    )


@dataclass(frozen=True)
class _FeatureExporter:
    """Writes a feature table and its auxiliary tables."""

    table: FeatureTable
    as_of: date
    options: ExportOptions
    payment_count_cap: int
    left_out_of_file: Sequence[str] = ()
    snapshots: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def cohort_columns(self) -> list[str]:
        return [
            name for name in self.table.cohort.columns if name in self.table.columns
        ]

    def run(
        self, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Aggregate the inputs into cached DataFrames and write all outputs from them concurrently.

        Payments are scanned twice: for the summary, which also identifies hot keys, and for the latest rows.
        """
        folder = get_job_folder(spark, output_dir, self.table.name)
        single_file = self.options.single_files
        writers = {
            name: make_csv_writer(spark, f"{folder}/{name}.csv", single_file)
            for name in (*_ALWAYS_SHARDED_TABLES, *self.snapshots)
        }
        history, cohort = read_history(spark, input_dir, self.table.cohort)
        payment_summary = PAYMENT_ACTIVITY.summarize(
            history.payments, count("*").alias("payment_rows")
        )
        joined_df = left_join_all(
            cohort.select(*self.cohort_columns),
            KEY,
            history.members,
            history.usage,
            payment_summary,
        )
        if self.options.empty_sum is not None:
            joined_df = joined_df.fillna(
                self.options.empty_sum,
                [*PAYMENT_ACTIVITY.measures, *USAGE_ACTIVITY.measures],
            )
        with cached(payment_summary), cached(joined_df) as subscribers:
            base_df = subscribers.drop(
                PAYMENT_ACTIVITY.packed_date, *PAYMENT_ACTIVITY.measures
            )
            key_stats = payment_summary.select(
                KEY, PAYMENT_ACTIVITY.packed_date, "payment_rows"
            )
            with cached(
                with_latest_payments(base_df, history.payments, key_stats), eager=True
            ) as latest_payments:
                return self._write(subscribers, latest_payments, folder, writers)

    def _write(
        self,
        subscribers: DataFrame,
        latest_payments: DataFrame,
        folder: str,
        writers: dict[str, Callable],
    ) -> DataFrame:
        wide_df = with_payment_features(
            with_subscriber_features(latest_payments, self.as_of), self.as_of
        )
        features_with_ties = wide_df.select(*self.table.columns)
        features = (
            features_with_ties
            if self.table.keeps_ties
            else deduplicate_tied_payments(features_with_ties)
        )
        sharded_outputs = {
            "features": features_with_ties,
            **self._side_tables(subscribers, latest_payments),
        }
        single_file_outputs = self._single_files(
            sharded_outputs["members"], features_with_ties, features
        )
        enabled_outputs = (
            single_file_outputs if self.options.single_files else self.snapshots
        )
        write_tasks = [
            partial(store, features, f"{folder}/table"),
            *(
                partial(writers[name], single_file_outputs[name])
                for name in enabled_outputs
            ),
            *(
                partial(write_csv_shards, df, f"{folder}/{name}")
                for name, df in sharded_outputs.items()
            ),
        ]
        return run_concurrently(latest_payments.sparkSession, write_tasks)[0]

    def _side_tables(
        self, subscribers: DataFrame, latest_payments: DataFrame
    ) -> dict[str, DataFrame]:
        cohort_columns = self.cohort_columns
        as_of = self.as_of
        return {
            "cohort": subscribers.select(*cohort_columns),
            "members": with_profile_features(
                subscribers.select(*cohort_columns, *MEMBERS.columns[1:]), as_of
            ),
            "payments_last_date": subscribers.select(
                *cohort_columns, *PAYMENT_ACTIVITY.last_date_columns(as_of)
            ),
            "payments_count": subscribers.select(
                *cohort_columns, *PAYMENT_ACTIVITY.count_columns(self.payment_count_cap)
            ),
            "payments_totals": subscribers.select(
                *cohort_columns, *PAYMENT_ACTIVITY.measures
            ),
            "payments_latest": with_payment_features(
                latest_payments.select(*cohort_columns, *PAYMENTS.columns[1:]), as_of
            ),
            "logs_last_date": subscribers.select(
                KEY, *USAGE_ACTIVITY.last_date_columns(as_of)
            ),
            "logs_count": subscribers.select(KEY, *USAGE_ACTIVITY.count_columns()),
            "logs_totals": subscribers.select(KEY, *USAGE_ACTIVITY.measures),
        }

    def _single_files(
        self, members: DataFrame, features_with_ties: DataFrame, features: DataFrame
    ) -> dict[str, DataFrame]:
        snapshots = {
            name: (
                members if set(columns) <= set(members.columns) else features_with_ties
            ).select(*columns)
            for name, columns in self.snapshots.items()
        }
        return {
            "members": members,
            "features": features.drop(*self.left_out_of_file),
            **snapshots,
        }
