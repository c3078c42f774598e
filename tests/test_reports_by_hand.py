"""Test reports on the worked example against hand-calculated expected values."""

import math
from pathlib import Path

import pytest

from churnloom.plans import (
    audits,
    csv_jobs,
    evaluation,
    extracts,
    feature_tables,
    profiles,
)
from churnloom.schemas import (
    MEMBER_CSV,
    PAYMENT_CSV,
    PAYMENTS,
    TRAINING_COHORT,
    USER_LOGS,
)
from tests.helpers import assert_same_rows, write_rows
from tests.inputs import to_line_rows


def add(folder: str, table, *rows) -> None:
    write_rows(Path(folder), table, rows, "added")


def test_cohort_coverage(spark, worked_example):
    add(worked_example, TRAINING_COHORT, ("z", None), ("A", 0))
    expected = [
        ("training_cohort", "members", 4, 2, 4, 0, 0),
        ("training_cohort", "payments", 4, 2, 6, 0, 0),
        ("training_cohort", "user_logs", 3, 3, 4, 0, 0),
        ("scoring_cohort", "members", 3, 1, 3, 1, 1),
        ("scoring_cohort", "payments", 3, 1, 5, 1, 1),
        ("scoring_cohort", "user_logs", 2, 2, 3, 1, 1),
    ]
    assert_same_rows(audits.cohort_coverage(spark, worked_example), expected)


def test_invalid_dates(spark, worked_example):
    add(
        worked_example,
        PAYMENTS,
        *[("y", 1, 1, 1, 1, 1, 0, 20170300, 0)] * 2,
        ("y", 1, 1, 1, 1, 1, 170322, None, 0)
    )
    add(
        worked_example,
        USER_LOGS,
        ("a", 20160229, 1, 1, 1, 1, 1.0),
        ("a", 99999999, 1, 1, 1, 1, 1.0),
    )
    expected = [
        ("members", "registration_init_time", "c", 20170229, 1),
        ("payments", "transaction_date", "y", 0, 2),
        ("payments", "membership_expire_date", "y", 20170300, 2),
        ("user_logs", "log_date", "a", 99999999, 1),
    ]
    assert_same_rows(audits.invalid_dates(spark, worked_example), expected)


def test_tied_payment_audit(spark, worked_example):
    add(worked_example, PAYMENTS, *[("d", *[None] * 8)] * 3)
    expected = [
        ("b", 1, 20170301, 2, 2, 0, 149, 1),
        ("d", 1, None, 3, 1, None, None, 0),
    ]
    assert_same_rows(audits.tied_payment_audit(spark, worked_example), expected)


def test_churn_by_segment(spark, worked_example):
    actual_df = profiles.churn_by_segment(spark, worked_example).filter(
        "column_name IN ('lcount', 'payment_plan_days')"
    )
    expected = [
        ("lcount", "0", 2, 2, 1.0),
        ("lcount", "1", 1, 0, 0.0),
        ("lcount", "2", 1, 0, 0.0),
        ("payment_plan_days", "7", 1, 1, 1.0),
        ("payment_plan_days", "30", 2, 1, 0.5),
        ("payment_plan_days", "90", 1, 0, 0.0),
        ("payment_plan_days", "missing", 1, 1, 1.0),
    ]
    assert_same_rows(actual_df, expected)


def test_feature_drift(spark, worked_example):
    # payment_plan_days is 30, 30, 7, 90 and null in training, and 30, 30, 90 and null in scoring.
    train_stddev = math.sqrt((2 * 9.25**2 + 32.25**2 + 50.75**2) / 3)
    stats_by_feature = {
        name: stats
        for name, *stats in profiles.feature_drift(spark, worked_example).collect()
    }
    expected = [
        39.25,
        train_stddev,
        0.2,
        50,
        math.sqrt(1200),
        0.25,
        10.75 / train_stddev,
    ]
    assert len(stats_by_feature) == 11 and stats_by_feature[
        "payment_plan_days"
    ] == pytest.approx(expected)


def test_subscriber_snapshot(spark, worked_example):
    add(
        worked_example,
        USER_LOGS,
        ("y", None, 1, 1, 1, 4, math.nan),
        ("z", 20170332, 1, 1, 1, 1, 1.0),
    )
    expected = [
        ("a", True, 2, 16, 278, 0, 2, 1, 15, 1500.0),
        ("b", True, 2, 30, 149, 1, 0, None, 0, 0.0),
        ("c", True, 1, 90, 400, 0, 1, 0, 1, 200.25),
        ("y", False, 0, None, 0, 0, 0, None, 4, 0.0),
        ("z", True, 1, 21, 99, 0, 2, None, 10, 10.0),
    ]
    assert_same_rows(
        feature_tables.subscriber_snapshot(spark, worked_example), expected
    )


def test_table_shape(spark, worked_example):
    actual_rows = profiles.table_shape(spark, worked_example).collect()
    expected_shapes = [
        ("train_forest", 5, 4, 20),
        ("train_encoded", 5, 4, 13),
        ("score_encoded", 4, 4, 14),
    ]
    assert_same_rows(
        [row[:4] for row in actual_rows], [*expected_shapes, ("score_minimal", 4, 4, 8)]
    )
    minimal_columns = "msno,bd,days_since_last_trans,payment_plan_days,actual_amount_paid,lcount,num_unq,total_secs"
    assert minimal_columns in [row.column_names for row in actual_rows]


def test_csv_infer_schema(spark, tmp_path):
    # The last two lines of this synthetic CSV are malformed, so schema inference ignores them.
    lines = [
        ',"a,b",c,d,e',
        "0,-1,1,1,NA",
        '1,"2",2.5,x,',
        "",
        "2,NULL,3,1e5,NaN",
        "3,x,x",
        '4,"x,x,x,x',
    ]
    write_rows(tmp_path, PAYMENT_CSV, to_line_rows({"p.csv": lines}))
    write_rows(tmp_path, MEMBER_CSV, to_line_rows({"m.csv": ['"broken', "1"]}))
    columns = [
        ("", "bigint", 3, 0),
        ("a,b", "bigint", 2, 1),
        ("c", "double", 3, 0),
        ("d", "string", 3, 0),
    ]
    expected = [
        ("payment_csv", "p.csv", position, *column)
        for position, column in enumerate([*columns, ("e", "empty", 0, 3)], 1)
    ]
    assert_same_rows(csv_jobs.csv_infer_schema(spark, str(tmp_path)), expected)


def test_fill_missing(spark, worked_example):
    columns = (
        "msno",
        "gender",
        "registered_via",
        "payment_method_id",
        "actual_amount_paid",
        "lcount",
        "total_secs",
    )
    expected = [
        ("a", "male", 7, 41, 129, 2, 1500.0),
        ("b", None, 11, 38, 149, 0, -1.0),
        ("b", None, 11, 41, 0, 0, -1.0),
        ("c", "Female", 3, 36, 400, 1, 200.25),
        ("d", None, None, -1, -1, 0, -1.0),
    ]
    assert_same_rows(
        feature_tables.fill_missing(spark, worked_example).select(*columns), expected
    )


def test_rename_columns(spark, worked_example):
    actual_df = extracts.rename_columns(spark, worked_example)
    assert actual_df.columns == [
        "msno",
        "last_transaction_date",
        "trans_count",
        "total_paid",
        "cancellations",
    ]
    expected = [
        ("a", 20170315, 2, 278, 0),
        ("b", 20170301, 2, 149, 1),
        ("c", 20161231, 1, 400, 0),
    ]
    assert_same_rows(actual_df, [*expected, ("z", 20170310, 1, 99, 0)])


def test_baseline_log_loss(spark, worked_example):
    # Subscriber e is in d's segment but did not churn. Every other segment contains a single class.
    add(worked_example, TRAINING_COHORT, ("e", 0), ("f", None))
    overall_loss = -0.4 * math.log(0.4) - 0.6 * math.log(0.6)
    expected = [
        ("zero", 5, -0.4 * math.log(1e-15)),
        ("overall", 5, overall_loss),
        ("segment", 5, 0.4 * math.log(2)),
    ]
    assert_same_rows(evaluation.log_loss(spark, worked_example), expected)
