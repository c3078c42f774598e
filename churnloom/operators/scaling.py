"""Feature scaling for numeric columns.

Statistics are computed in one aggregation and then applied as literals, so the rows themselves are never shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from churnloom.functions.cleaning import clamp
from churnloom.operators.profiling import (
    ColumnProfile,
    collect_per_column,
    moments,
    aggregate_per_name,
    profile_columns,
)
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe

# Values further than this many standard deviations from the mean count as outliers.
CLIP_DEVIATIONS = 2.0

# A mean this close to zero is floating-point noise.
_NEGLIGIBLE_MEAN = 1e-9

_RANGE_REPORT_SCHEMA = (
    "column_name string, bound double, min_value double, max_value double, mean double, "
    "clipped_low bigint, clipped_high bigint"
)


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores. Nulls are preserved, and a constant column becomes all null."""
    return rows.withColumns(
        {
            name: (
                (col(name) - stats.mean) / stats.stddev
                if stats.stddev
                else lit(None).cast("double")
            )
            for name, stats in collect_per_column(rows, columns, moments).items()
        }
    )


def sigma_clip(
    rows: DataFrame, columns: Sequence[str], num_stddevs: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Clip columns to within ``num_stddevs`` sample standard deviations of their mean. Nulls are preserved."""
    _check_deviations(num_stddevs)
    clipped = {name: col(name).cast("double") for name in columns}
    for name, stats in collect_per_column(rows, columns, moments).items():
        if stats.stddev:
            max_deviation = num_stddevs * stats.stddev
            clipped[name] = clamp(
                clipped[name], stats.mean - max_deviation, stats.mean + max_deviation
            )
    return rows.withColumns(clipped)


def missing_flag_name(column: str) -> str:
    """Return the name of the missing-value indicator for ``column``."""
    return f"{column}_missing"


@dataclass(frozen=True)
class Scale:
    """Normalization parameters for one column. A ``bound`` of None disables clipping."""

    mean: float
    stddev: float
    bound: float | None
    had_missing: bool

    @classmethod
    def of(cls, profile: ColumnProfile, num_stddevs: float | None) -> "Scale":
        # Imputed z-scores have mean 0 and this standard deviation, so the bound needs no extra pass over the data.
        imputed_stddev = math.sqrt((profile.value_count - 1) / (profile.row_count - 1))
        bound = None if num_stddevs is None else num_stddevs * imputed_stddev
        return cls(
            profile.mean, profile.stddev, bound, profile.value_count < profile.row_count
        )

    def imputed(self, column: Column) -> Column:
        return coalesce((column - self.mean) / self.stddev, lit(0.0))

    def normalized(self, column: Column) -> Column:
        z_score = self.imputed(column)
        return (
            z_score
            if self.bound is None
            else least(greatest(z_score, lit(-self.bound)), lit(self.bound))
        )


@dataclass(frozen=True)
class Normalizer:
    """Standardizes, imputes and clips the continuous columns of a table, and flags missing values.

    Fit it on the training table and apply it to any other, so that values are scaled consistently in both.
    """

    scales: dict[str, Scale]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        num_stddevs: float | None = CLIP_DEVIATIONS,
    ) -> "Normalizer":
        """Fit scaling parameters for the ``columns`` that profiling identifies as continuous."""
        if num_stddevs is not None:
            _check_deviations(num_stddevs)
        profiles = profile_columns(rows, columns)
        return cls(
            {
                profile.name: Scale.of(profile, num_stddevs)
                for profile in profiles
                if profile.is_continuous
            }
        )

    def transform(
        self, rows: DataFrame, columns_to_flag: Sequence[str] | None = None
    ) -> DataFrame:
        """Scale the continuous columns, pass the others through, and append flags for imputed values.

        By default a column is flagged if it had missing values during fitting. Pass ``columns_to_flag`` to get
        an output schema that doesn't depend on the data.
        """
        if columns_to_flag is None:
            columns_to_flag = [
                name for name, scale in self.scales.items() if scale.had_missing
            ]
        scaled = {
            name: scale.normalized(col(name)) for name, scale in self.scales.items()
        }
        flags = {
            missing_flag_name(name): (
                col(name).isNull().cast("int") if name in scaled else lit(0)
            )
            for name in columns_to_flag
        }
        return rows.withColumns({**scaled, **flags})

    def range_report(self, rows: DataFrame) -> DataFrame:
        """Report each scaled column's range and mean after ``transform``, and the number of clipped values."""
        if not self.scales:
            return create_local_dataframe(rows.sparkSession, [], _RANGE_REPORT_SCHEMA)

        def build_aggregates(column: Column, scale: Scale) -> dict[str, Column]:
            unclipped = scale.imputed(column)
            clipped = scale.normalized(column)
            bound = lit(scale.bound).cast("double")
            mean = avg(clipped)
            return {
                "bound": bound,
                "min_value": F.min(clipped),
                "max_value": F.max(clipped),
                "mean": when(F.abs(mean) <= _NEGLIGIBLE_MEAN, 0.0).otherwise(mean),
                "clipped_low": count_if(unclipped < -bound),
                "clipped_high": count_if(unclipped > bound),
            }

        return aggregate_per_name(
            rows,
            {
                name: build_aggregates(col(name), scale)
                for name, scale in self.scales.items()
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Normalizer":
        return cls.from_dict(json.loads(files.read_text(spark, path)))

    @classmethod
    def from_dict(cls, data: dict) -> "Normalizer":
        return cls({name: Scale(**scale) for name, scale in data["scales"].items()})


def _check_deviations(num_stddevs: float) -> None:
    if not num_stddevs >= 0:
        raise ValueError(f"The number of standard deviations can't be {num_stddevs}")
