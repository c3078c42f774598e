"""Per-subscriber aggregates of payments and usage logs.

Both fact tables are aggregated to a latest date, a count and sums before any join. With map-side partial
aggregation, even a hot key shuffles only one row per task.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from churnloom.functions.cleaning import capped
from churnloom.functions.dates import AS_OF, days_before, decode_date
from churnloom.functions.flags import has_activity
from churnloom.operators.joins import outer_join_all
from churnloom.schemas import KEY, USAGE_MEASURES
from churnloom.sources.csv_files import replace_nan_with_null


@dataclass(frozen=True)
class ActivitySpec:
    """Input and output column names for aggregating a fact table.

    A summary stores the maximum ``packed_date`` and the sums of ``measures`` under their source column names.
    """

    packed_date: str
    measures: tuple[str, ...]
    last_day: str
    days_since: str
    count: str
    capped_count: str
    cap: int
    active_flag: str | None = None

    def summarize(self, facts: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per subscriber. The count excludes null dates; sums cover all rows and ignore NaN."""
        return self._reduce(
            replace_nan_with_null(facts), F.count(self.packed_date), extra_aggs
        )

    def combine(self, summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial aggregates of disjoint sets of facts into one row per subscriber."""
        return self._reduce(summaries, F.sum(self.count), extra_aggs)

    def summary_columns(self) -> list[Column | str]:
        """Return all summary columns, with the capped count after the raw count."""
        capped_count = self.capped_count_column().alias(self.capped_count)
        return [KEY, self.packed_date, self.count, capped_count, *self.measures]

    def last_date_columns(self, as_of: date = AS_OF) -> list[Column]:
        """Return the latest date, packed and decoded, and the days since. Null or invalid dates decode to ``as_of``."""
        packed_date = col(self.packed_date)
        last_date = decode_date(packed_date, fallback=as_of)
        return [
            packed_date,
            last_date.alias(self.last_day),
            days_before(last_date, as_of).alias(self.days_since),
        ]

    def count_columns(self, cap: int | None = None) -> list[Column]:
        """Return the raw and capped counts and the optional activity flag. Null counts default to 0."""
        capped_count = self.capped_count_column(cap)
        flag_cols = (
            [has_activity(capped_count).alias(self.active_flag)]
            if self.active_flag
            else []
        )
        return [
            coalesce(self.count, lit(0)).alias(self.count),
            capped_count.alias(self.capped_count),
            *flag_cols,
        ]

    def capped_count_column(self, cap: int | None = None) -> Column:
        return capped(col(self.count), self.cap if cap is None else cap, missing=0)

    def total_columns(self, fill_value: int | None = None) -> list[Column]:
        """Return the sums, filling nulls with ``fill_value``. ``None`` keeps them null to be flagged downstream."""
        return [coalesce(name, lit(fill_value)).alias(name) for name in self.measures]

    def _reduce(
        self, df: DataFrame, count_expr: Column, extra_aggs: tuple[Column, ...]
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.measures)
        max_date = F.max(self.packed_date).alias(self.packed_date)
        return df.groupBy(KEY).agg(
            max_date, count_expr.alias(self.count), *sums, *extra_aggs
        )


# Counts are capped at 15 payments and at 25 usage rows.
PAYMENT_ACTIVITY = ActivitySpec(
    packed_date="transaction_date",
    measures=("actual_amount_paid", "is_cancel"),
    last_day="last_tdate",
    days_since="days_since_last_trans",
    count="trans_count",
    capped_count="tcount",
    cap=15,
    active_flag="has_trans",
)

USAGE_ACTIVITY = ActivitySpec(
    packed_date="log_date",
    measures=tuple(USAGE_MEASURES),
    last_day="last_udate",
    days_since="days_since_last_log",
    count="ulogs_count",
    capped_count="lcount",
    cap=25,
)


def build_activity_snapshot(
    members: DataFrame, payments: DataFrame, logs: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return activity aggregates for every subscriber in any of the input tables.

    Unlike in the feature tables, recency is null without a valid date, to distinguish no activity from
    activity on the as-of date.
    """

    def days_since_last(spec: ActivitySpec) -> Column:
        last_date = decode_date(col(spec.packed_date))
        return days_before(last_date, as_of, missing=None).alias(spec.days_since)

    def zero_if_null(name: str, alias: str | None = None) -> Column:
        return coalesce(name, lit(0)).alias(alias or name)

    profiles = members.select(KEY, lit(True).alias("has_profile"))
    return outer_join_all(
        KEY,
        profiles,
        PAYMENT_ACTIVITY.summarize(payments),
        USAGE_ACTIVITY.summarize(logs),
    ).select(
        KEY,
        col("has_profile").isNotNull().alias("has_profile"),
        zero_if_null(PAYMENT_ACTIVITY.count),
        days_since_last(PAYMENT_ACTIVITY),
        zero_if_null("actual_amount_paid", "total_paid"),
        zero_if_null("is_cancel", "cancellations"),
        zero_if_null(USAGE_ACTIVITY.count),
        days_since_last(USAGE_ACTIVITY),
        zero_if_null("num_unq"),
        zero_if_null("total_secs"),
    )
