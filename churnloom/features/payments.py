"""Subscriber payment features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from churnloom.functions.dates import AS_OF, days_after, days_before, decode_date
from churnloom.functions.flags import flag_equals, flag_not_equals
from churnloom.operators.latest import join_latest_rows, get_max_row_per_key
from churnloom.schemas import KEY

# The most common payment method and plan length, each encoded as one-vs-rest flags.
USUAL_METHOD, USUAL_PLAN_DAYS = 41, 30

# The current payment is the maximum by these columns. Ties are broken by the remaining columns in schema order.
PAYMENT_ORDER_COLUMNS = ("transaction_date", "payment_plan_days", "actual_amount_paid")


def select_current_payments(payments: DataFrame) -> DataFrame:
    """Return the latest payment row for each subscriber, breaking ties deterministically."""
    return get_max_row_per_key(payments, KEY, PAYMENT_ORDER_COLUMNS)


def with_latest_payments(
    subscribers: DataFrame, payments: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Left join each subscriber to all payments on their latest transaction date."""
    return join_latest_rows(subscribers, payments, KEY, "transaction_date", sizes)


def plan_flags() -> dict[str, Column]:
    """Return flags for the most common payment method and plan length, and their complements."""
    method = col("payment_method_id")
    plan_days = col("payment_plan_days")
    return {
        f"pmethod_{USUAL_METHOD}": flag_equals(method, USUAL_METHOD),
        "pmethod_oth": flag_not_equals(method, USUAL_METHOD),
        f"plan_days_{USUAL_PLAN_DAYS}": flag_equals(plan_days, USUAL_PLAN_DAYS),
        "plan_days_oth": flag_not_equals(plan_days, USUAL_PLAN_DAYS),
    }


def recency_features(as_of: date = AS_OF) -> dict[str, Column]:
    """Return the payment date and days since payment. Null or invalid dates default to ``as_of``."""
    payment_date = decode_date(col("transaction_date"), fallback=as_of)
    return {
        "last_tdate": payment_date,
        "days_since_last_trans": days_before(payment_date, as_of),
    }


def expiry_features(as_of: date = AS_OF) -> dict[str, Column]:
    """Return the membership expiry date and days until expiry. Null or invalid dates default to ``as_of``."""
    expiry_date = decode_date(col("membership_expire_date"), fallback=as_of)
    return {"texpdate": expiry_date, "days2texp": days_after(expiry_date, as_of)}


def with_payment_features(payments: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Append recency, expiry and plan flags to payment rows."""
    return payments.withColumns(
        {**recency_features(as_of), **expiry_features(as_of), **plan_flags()}
    )


def summarize_tied_payments(subscribers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return row counts and amount ranges for subscribers with multiple payments on their latest date.

    The latest payments are already partitioned by subscriber, so the aggregation needs no extra shuffle.
    """
    latest_payments = with_latest_payments(subscribers, payments)
    row_count = col("count")
    return (
        latest_payments.groupBy(*latest_payments.columns)
        .count()
        .groupBy(*subscribers.columns, "transaction_date")
        .agg(
            F.sum(row_count).alias("tied_rows"),
            count("*").alias("distinct_rows"),
            F.min("actual_amount_paid").alias("min_paid"),
            F.max("actual_amount_paid").alias("max_paid"),
            F.sum(when(col("is_cancel") == 1, row_count).otherwise(0)).alias(
                "cancel_rows"
            ),
        )
        .filter(col("tied_rows") > 1)
    )
