"""Jobs that apply column derivation rules to full raw tables and return each result next to its source value.

Feature tables contain only the results, and only for a cohort. These views show a rule's effect on all the data.
Each is a scan without a shuffle, unless it aggregates counts.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from churnloom.features import payments, profile
from churnloom.features.activity import PAYMENT_ACTIVITY, USAGE_ACTIVITY
from churnloom.features.payments import USUAL_METHOD, USUAL_PLAN_DAYS
from churnloom.functions import cleaning, dates, flags
from churnloom.functions.dates import AS_OF
from churnloom.operators.derive import DerivationRule, apply_rules
from churnloom.operators.joins import left_join_all
from churnloom.schemas import KEY, MEMBERS, PAYMENTS, USER_LOGS, Table
from churnloom.sources.tables import read_table, read_tables


def derive_columns(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    *,
    rules: Iterable[DerivationRule] | None = None
) -> DataFrame:
    """Return each payment's key, packed date and one column per rule. Defaults to date, cap and flag rules."""
    default_rules = (
        DerivationRule("tdate", dates.decode_date, "transaction_date"),
        DerivationRule("days_before", dates.days_before, "tdate", {"as_of": as_of}),
        DerivationRule("months_before", dates.months_before, "tdate", {"as_of": as_of}),
        DerivationRule(
            "days_after", _days_until, "membership_expire_date", {"as_of": as_of}
        ),
        DerivationRule(
            "plan_days_capped",
            cleaning.capped,
            "payment_plan_days",
            {"cap": USUAL_PLAN_DAYS},
        ),
        DerivationRule(
            "pmethod_41",
            flags.flag_equals,
            "payment_method_id",
            {"value": USUAL_METHOD},
        ),
        DerivationRule(
            "pmethod_oth",
            flags.flag_not_equals,
            "payment_method_id",
            {"value": USUAL_METHOD},
        ),
    )
    selected_rules = default_rules if rules is None else tuple(rules)
    output_columns = dict.fromkeys(
        [KEY, "transaction_date", *(rule.target for rule in selected_rules)]
    )
    return apply_rules(read_table(spark, input_dir, PAYMENTS), selected_rules).select(
        *output_columns
    )


def decode_dates(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Decode each payment's transaction and expiry dates, falling back to ``as_of`` if missing or invalid."""
    transaction_rule = DerivationRule(
        "tdate", dates.decode_date, "transaction_date", {"fallback": as_of}
    )
    expiry_rule = DerivationRule(
        "texpdate", dates.decode_date, "membership_expire_date", {"fallback": as_of}
    )
    return _read_and_apply_rules(
        spark, input_dir, PAYMENTS, transaction_rule, expiry_rule
    )


def days_before(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the age of each usage row in days, or -1 if it has no valid date."""
    date_rule = DerivationRule("udate", dates.decode_date, "log_date")
    return _read_and_apply_rules(
        spark,
        input_dir,
        USER_LOGS,
        date_rule,
        DerivationRule("days_before", dates.days_before, "udate", {"as_of": as_of}),
    )


def days_after(spark: SparkSession, input_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each payment's remaining membership days, or -1 if it has no valid expiry date."""
    rule = DerivationRule(
        "days_after", _days_until, "membership_expire_date", {"as_of": as_of}
    )
    return _read_and_apply_rules(spark, input_dir, PAYMENTS, rule)


def months_before(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each profile's tenure in whole 30-day periods, or -1 if it has no valid registration date."""
    date_rule = DerivationRule("regdate", dates.decode_date, "registration_init_time")
    tenure_rule = DerivationRule(
        "months_before", dates.months_before, "regdate", {"as_of": as_of}
    )
    return _read_and_apply_rules(spark, input_dir, MEMBERS, date_rule, tenure_rule)


def clean_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each profile's raw age and its cleaned value within the plausible range."""
    return _read_and_apply_rules(
        spark, input_dir, MEMBERS, DerivationRule("age", cleaning.clean_age, "bd")
    )


def gender_signed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each profile's gender as a signed number, ignoring case."""
    return _read_and_apply_rules(
        spark,
        input_dir,
        MEMBERS,
        DerivationRule("gender_signed", cleaning.signed_gender, "gender"),
    )


def gender_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each profile's gender as three flags."""
    return (
        read_table(spark, input_dir, MEMBERS)
        .select(KEY, "gender")
        .withColumns(profile.gender_flags())
    )


def channel_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each profile's registration channel as six flags."""
    return (
        read_table(spark, input_dir, MEMBERS)
        .select(KEY, "registered_via")
        .withColumns(profile.channel_flags())
    )


def plan_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each payment uses the usual payment method and plan length."""
    plans = read_table(spark, input_dir, PAYMENTS).select(
        KEY, "payment_method_id", "payment_plan_days"
    )
    return plans.withColumns(payments.plan_flags())


def flag_equals(
    spark: SparkSession, input_dir: str, method: int = USUAL_METHOD
) -> DataFrame:
    """Flag payments whose payment method is non-null and equals ``method``."""
    rule = DerivationRule(
        "by_method", flags.flag_equals, "payment_method_id", {"value": method}
    )
    return _read_and_apply_rules(spark, input_dir, PAYMENTS, rule)


def flag_not_equals(
    spark: SparkSession, input_dir: str, plan_days: int = USUAL_PLAN_DAYS
) -> DataFrame:
    """Flag payments whose plan length is null or differs from ``plan_days``."""
    rule = DerivationRule(
        "other_plan", flags.flag_not_equals, "payment_plan_days", {"value": plan_days}
    )
    return _read_and_apply_rules(spark, input_dir, PAYMENTS, rule)


def flag_not_in(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each profile's channel and gender are outside the categories known to the models."""
    channel_rule = DerivationRule(
        "reg_via_unk", flags.flag_not_in, "registered_via", {"values": profile.CHANNELS}
    )
    gender_rule = DerivationRule(
        "gen_unk", flags.flag_not_in, "gender", {"values": profile.GENDERS}
    )
    return _read_and_apply_rules(spark, input_dir, MEMBERS, channel_rule, gender_rule)


def flag_has_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each profile has a dated payment and whether it has a dated usage row."""
    members, transactions, logs = read_tables(
        spark, input_dir, MEMBERS, PAYMENTS, USER_LOGS
    )
    return left_join_all(
        members,
        KEY,
        PAYMENT_ACTIVITY.summarize(transactions),
        USAGE_ACTIVITY.summarize(logs),
    ).select(
        KEY,
        flags.has_activity(col(PAYMENT_ACTIVITY.count)).alias("has_trans"),
        flags.has_activity(col(USAGE_ACTIVITY.count)).alias("has_logs"),
    )


def cap_counts(
    spark: SparkSession, input_dir: str, cap: int = PAYMENT_ACTIVITY.cap
) -> DataFrame:
    """Return each profile's raw and capped counts of dated payments (null and -1 if it has no payments at all)."""
    members, transactions = read_tables(spark, input_dir, MEMBERS, PAYMENTS)
    capped_count = cleaning.capped(col(PAYMENT_ACTIVITY.count), cap).alias(
        PAYMENT_ACTIVITY.capped_count
    )
    return left_join_all(members, KEY, PAYMENT_ACTIVITY.summarize(transactions)).select(
        KEY, PAYMENT_ACTIVITY.count, capped_count
    )


def _days_until(packed: Column, as_of: date) -> Column:
    return dates.days_after(dates.decode_date(packed), as_of)


def _read_and_apply_rules(
    spark: SparkSession, input_dir: str, table: Table, *rules: DerivationRule
) -> DataFrame:
    output_columns = dict.fromkeys(
        name for rule in rules for name in (rule.source, rule.target)
    )
    return apply_rules(read_table(spark, input_dir, table), rules).select(
        KEY, *output_columns
    )
