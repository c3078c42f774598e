"""Jobs that scale, impute and clip features, and reports on the normalized values."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.normalized import (
    ENCODED_PREDICTORS,
    NULLABLE_PREDICTORS,
    fit_normalizer,
    build_model_inputs,
)
from churnloom.features.tables import (
    SCORE_ENCODED,
    TRAIN_ENCODED,
    read_features,
    build_training_and_scoring_features,
)
from churnloom.functions.dates import AS_OF
from churnloom.operators import scaling
from churnloom.operators.density import kernel_density
from churnloom.operators.scaling import CLIP_DEVIATIONS, Normalizer
from churnloom.schemas import KEY, LABEL, USAGE_MEASURES, USER_LOGS
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import make_csv_writer, write_csv_report
from churnloom.sources.tables import read_table
from churnloom.storage.workspace import get_job_folder, materialize, store

# Clipped z-scores lie in [-2, 2]; the grid extends three bandwidths beyond that range.
DENSITY_POINTS = tuple(tenths / 10 for tenths in range(-35, 36))
DENSITY_BANDWIDTH = 0.5


def normalize_stored(
    spark: SparkSession,
    table_path: str,
    output_dir: str | None = None,
    deviations: float | None = CLIP_DEVIATIONS,
    keep_label: bool = True,
    single_file: bool = True,
) -> DataFrame:
    """Normalize a stored feature table using its own statistics.

    Writes ``normalized.csv``, with missing-value indicators only for columns that had missing values; ``ranges.csv``,
    with each scaled column's min, max and mean; and ``normalizer.json``. The returned DataFrame always includes every
    indicator. If ``single_file`` is false, ``normalized.csv`` is a folder of shards.
    """
    folder = get_job_folder(spark, output_dir, "normalize_stored")
    write_csv = make_csv_writer(spark, f"{folder}/normalized.csv", single_file)
    features = materialize(read_features(spark, table_path))
    return _normalize(
        features if keep_label else features.drop(LABEL), folder, deviations, write_csv
    )


def normalize_train(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Store the encoded training table, then standardize, flag, impute and clip its continuous columns."""
    folder = get_job_folder(spark, output_dir, "normalize_train")
    return _store_and_normalize(
        TRAIN_ENCODED.from_folder(spark, input_dir, as_of), folder, single_file
    )


def normalize_train_unclipped(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Normalize the encoded training table without clipping, preserving the magnitude of outliers."""
    folder = get_job_folder(spark, output_dir, "normalize_train_unclipped")
    return _store_and_normalize(
        TRAIN_ENCODED.from_folder(spark, input_dir, as_of), folder, single_file, None
    )


def normalize_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Normalize the encoded scoring table using its own statistics, and drop its placeholder label."""
    folder = get_job_folder(spark, output_dir, "normalize_score")
    return _store_and_normalize(
        SCORE_ENCODED.from_folder(spark, input_dir, as_of).drop(LABEL),
        folder,
        single_file,
    )


def normalize_score_as_trained(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Save the training table's normalizer and apply it to the scoring table, so model inputs match training."""
    training, scoring = build_training_and_scoring_features(
        spark, input_dir, TRAIN_ENCODED.columns, as_of
    )
    path = f"{get_job_folder(spark, output_dir, 'normalize_score_as_trained')}/normalizer.json"
    fit_normalizer(training).save(spark, path)
    return build_model_inputs(
        scoring.select(KEY, *ENCODED_PREDICTORS), Normalizer.load(spark, path)
    )


def column_range(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report each scaled training column's range and mean after clipping, and the number of clipped values."""
    features = TRAIN_ENCODED.stored(spark, input_dir, as_of)
    return fit_normalizer(features).range_report(features)


def feature_density(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    bandwidth: float = DENSITY_BANDWIDTH,
) -> DataFrame:
    """Compute a kernel density estimate for each scaled training column, as points to plot."""
    features = TRAIN_ENCODED.stored(spark, input_dir, as_of)
    normalizer = fit_normalizer(features)
    return kernel_density(
        normalizer.transform(features),
        list(normalizer.scales),
        DENSITY_POINTS,
        bandwidth,
    )


def missing_indicators(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return indicators showing which scaled values the normalizer imputes in each training row."""
    features = TRAIN_ENCODED.stored(spark, input_dir, as_of).select(
        KEY, LABEL, *NULLABLE_PREDICTORS
    )
    return build_model_inputs(features, fit_normalizer(features)).drop(
        *NULLABLE_PREDICTORS
    )


def standardize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the usage measures to z-scores computed over the whole table."""
    return scaling.standardize(
        read_table(spark, input_dir, USER_LOGS), list(USAGE_MEASURES)
    )


def impute_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the usage measures to z-scores and impute missing values with the mean, which is 0."""
    return standardize(spark, input_dir).fillna(0.0, list(USAGE_MEASURES))


def sigma_clip(
    spark: SparkSession, input_dir: str, deviations: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Clip each usage measure to within ``deviations`` standard deviations of its mean."""
    return scaling.sigma_clip(
        read_table(spark, input_dir, USER_LOGS), list(USAGE_MEASURES), deviations
    )


def _store_and_normalize(
    features: DataFrame,
    folder: str,
    single_file: bool,
    deviations: float | None = CLIP_DEVIATIONS,
) -> DataFrame:
    write_csv = make_csv_writer(
        features.sparkSession, f"{folder}/normalized.csv", single_file
    )
    return _normalize(
        store(features, f"{folder}/features"), folder, deviations, write_csv
    )


def _normalize(
    features: DataFrame, folder: str, deviations: float | None, write_csv: Callable
) -> DataFrame:
    spark = features.sparkSession
    normalizer = fit_normalizer(features, deviations)
    run_concurrently(
        spark,
        [
            lambda: write_csv(normalizer.transform(features)),
            lambda: write_csv_report(
                normalizer.range_report(features), f"{folder}/ranges.csv"
            ),
            lambda: normalizer.save(spark, f"{folder}/normalizer.json"),
        ],
    )
    return build_model_inputs(features, normalizer)
