"""Point-in-time feature backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from churnloom.features.activity import USAGE_ACTIVITY
from churnloom.features.payments import PAYMENT_ORDER_COLUMNS
from churnloom.features.tables import SCORE_MINIMAL, with_narrow_features
from churnloom.functions.dates import is_valid_date, pack_date
from churnloom.operators.joins import left_join_all
from churnloom.schemas import KEY


def build_point_in_time_features(
    cohort: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Build the narrow scoring features for each as-of date, using only facts with a valid date on or before it.

    All dates are aggregated in a single pass, so each fact table is scanned and shuffled once. Rows are
    exploded by date only after the joins.
    """
    if not as_of_dates:
        raise ValueError("At least one as-of date is needed")
    cutoffs = {as_of: pack_date(as_of) for as_of in as_of_dates}

    def filter_by_date(facts: DataFrame, date_col: str) -> DataFrame:
        return facts.filter(
            (col(date_col) <= max(cutoffs.values())) & is_valid_date(col(date_col))
        )

    payment_aggs = (
        filter_by_date(payments, "transaction_date")
        .groupBy(KEY)
        .agg(*map(_latest_payment_as_of, cutoffs.values()))
    )
    usage_aggs = (
        filter_by_date(logs, "log_date")
        .groupBy(KEY)
        .agg(*map(_aggregate_usage_as_of, cutoffs.values()))
    )
    snapshot_structs = [
        struct(
            lit(as_of).alias("as_of"),
            col(f"paid_{cutoff}").alias("paid"),
            col(f"used_{cutoff}").alias("used"),
        )
        for as_of, cutoff in cutoffs.items()
    ]
    snapshots = (
        left_join_all(cohort.select(KEY), KEY, members, payment_aggs, usage_aggs)
        .select(KEY, "bd", inline(array(*snapshot_structs)))
        .select("as_of", KEY, "bd", "paid.*", "used.*")
    )
    return with_narrow_features(snapshots).select("as_of", *SCORE_MINIMAL.columns)


def _latest_payment_as_of(cutoff: int) -> Column:
    return F.max(
        when(col("transaction_date") <= cutoff, struct(*PAYMENT_ORDER_COLUMNS))
    ).alias(f"paid_{cutoff}")


def _aggregate_usage_as_of(cutoff: int) -> Column:
    within_cutoff = col("log_date") <= cutoff
    sums = (
        F.sum(when(within_cutoff, col(name))).alias(name)
        for name in ("num_unq", "total_secs")
    )
    return struct(count_if(within_cutoff).alias(USAGE_ACTIVITY.count), *sums).alias(
        f"used_{cutoff}"
    )
