import csv
from datetime import date
from pathlib import Path

import pytest

from churnloom.features.tables import SCORE_MINIMAL, TRAIN_FOREST
from churnloom.plans import feature_tables, normalization, side_tables
from churnloom.plans.feature_tables import ExportOptions
from churnloom.schemas import MEMBERS, PAYMENTS, TRAINING_COHORT, USER_LOGS, Table
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    read_csv_records,
    read_rows,
    settings,
    write_rows,
)

NO_USAGE = (0, None, None, None, None, None)
WORKED_EXAMPLE_FEATURES = [
    (
        "a",
        0,
        30,
        "male",
        2,
        7,
        16,
        30,
        1,
        0,
        129,
        41,
        date(2017, 4, 15),
        15,
        2,
        4,
        1,
        2,
        15,
        1500.0,
    ),
    ("b", 1, 18, None, -1, 11, 30, 30, 1, 0, 149, 38, date(2017, 3, 31), 0, *NO_USAGE),
    ("b", 1, 18, None, -1, 11, 30, 7, 0, 1, 0, 41, date(2017, 3, 8), -23, *NO_USAGE),
    (
        "c",
        0,
        70,
        "Female",
        0,
        3,
        90,
        90,
        0,
        0,
        400,
        36,
        date(2017, 3, 31),
        0,
        1,
        0,
        0,
        1,
        1,
        200.25,
    ),
    (
        "d",
        1,
        25,
        None,
        0,
        None,
        0,
        None,
        None,
        None,
        None,
        None,
        date(2017, 3, 31),
        0,
        *NO_USAGE,
    ),
]


def values(path: Path) -> list[tuple]:
    return sorted(tuple(record.values()) for record in read_csv_records(path))


def as_text(rows) -> list[tuple]:
    return sorted(
        tuple("" if value is None else str(value) for value in row)
        for row in as_tuples(rows)
    )


def test_train_forest_matches_hand_computed_features(spark, worked_example, tmp_path):
    assert_same_rows(
        feature_tables.train_forest(spark, worked_example, str(tmp_path)),
        WORKED_EXAMPLE_FEATURES,
    )
    output_dir = tmp_path / "train_forest"
    assert (
        values(output_dir / "features")
        == values(output_dir / "features.csv")
        == as_text(WORKED_EXAMPLE_FEATURES)
    )


def test_single_file_export_can_be_disabled(spark, awkward, tmp_path):
    feature_tables.score_encoded(
        spark, awkward, str(tmp_path), options=ExportOptions(single_files=False)
    )
    output_dir = tmp_path / "score_encoded"
    assert not list(output_dir.glob("*.csv"))
    assert (
        max(
            int(record["tcount"])
            for record in read_csv_records(output_dir / "payments_count")
        )
        == 25
    )


def test_shards_only_rerun_raises_on_stale_single_files(
    spark, worked_example, tmp_path
):
    job_args = spark, worked_example, str(tmp_path)
    for stale_file in (
        "score_minimal/features.csv",
        "member_features/members.csv",
        "normalize_train/normalized.csv",
    ):
        (tmp_path / stale_file).parent.mkdir()
        (tmp_path / stale_file).write_text("msno\n")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="is a single file"):
        feature_tables.score_minimal(
            *job_args, options=ExportOptions(single_files=False)
        )
    for job in (side_tables.member_features, normalization.normalize_train):
        with pytest.raises(FileExistsError, match="is a single file"):
            job(*job_args, single_file=False)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_scoring_keeps_ties_in_shards_and_snapshots_only(
    spark, worked_example, tmp_path
):
    feature_tables.score_minimal(spark, worked_example, str(tmp_path))
    output_dir = tmp_path / "score_minimal"
    assert values(output_dir / "cohort") == [("a",), ("b",), ("c",), ("d",)]
    assert values(output_dir / "model_mem.csv") == [
        ("a", "30"),
        ("b", "18"),
        ("c", "70"),
        ("d", "25"),
    ]
    assert values(output_dir / "model_trans.csv")[1:3] == [
        ("b", "18", "30", "30", "149"),
        ("b", "18", "30", "7", "0"),
    ]
    assert len(values(output_dir / "features")) == 5
    assert [row[3] for row in values(output_dir / "features.csv")] == [
        "30",
        "30",
        "90",
        "",
    ]


def test_rerun_overwrites_output_using_new_as_of_date(
    spark, awkward, worked_example, tmp_path
):
    feature_tables.train_forest(spark, awkward, str(tmp_path))
    rerun_df = feature_tables.train_forest(
        spark, worked_example, str(tmp_path), as_of=date(2017, 4, 30)
    )
    date_diffs_df = rerun_df.select(
        "msno", "months_since_reg", "days_since_last_trans", "days2texp"
    )
    expected = [
        ("a", 3, 46, -15),
        ("b", 0, 60, -30),
        ("b", 0, 60, -53),
        ("c", 0, 120, -30),
        ("d", 0, 0, 0),
    ]
    assert_same_rows(date_diffs_df, expected)
    for output in (tmp_path / "train_forest").iterdir():
        if output.name != "table" and not output.name.startswith("."):
            assert {record["msno"] for record in read_csv_records(output)} == set(
                "abcd"
            ), output.name


def test_csv_input_columns_are_resolved_by_name(spark, worked_example, tmp_path):
    def format_int_as_float(value):
        return f"{value}.0" if isinstance(value, int) else value

    for table in (TRAINING_COHORT, MEMBERS, PAYMENTS, USER_LOGS):
        header = [table.aliases.get(name, name) for name in table.columns]
        with open(tmp_path / f"{table.name}.csv", "w", newline="") as csv_file:
            writer = csv.writer(csv_file)
            writer.writerow(["", "city", *reversed(header)])
            writer.writerows(
                [0, "x", *map(format_int_as_float, reversed(row))]
                for row in read_rows(worked_example, table)
            )
    assert_same_rows(
        TRAIN_FOREST.from_folder(spark, str(tmp_path)), WORKED_EXAMPLE_FEATURES
    )


def test_table_paths_can_be_overridden_in_config(spark, worked_example, tmp_path):
    (tmp_path / "march.csv").write_text("is_churn,msno\n1,a\n")
    table_paths = {
        "training_cohort": "march.csv",
        "user_logs": f"{worked_example}/user_logs.parquet",
    }
    with settings(
        spark,
        {f"spark.churnloom.table.{name}": path for name, path in table_paths.items()},
    ):
        assert_same_rows(side_tables.log_count(spark, str(tmp_path)), [("a", 2, 2)])


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    write_rows(tmp_path, TRAINING_COHORT, [("a", 0)])
    with pytest.raises(FileNotFoundError, match="Table members"):
        side_tables.member_features(spark, str(tmp_path))
    write_rows(
        tmp_path,
        Table("members", {"msno": "string", "bd": "bigint", "gender": "string"}),
        [("a", 1, "x")],
    )
    with pytest.raises(
        ValueError,
        match="members lacks the columns registered_via, registration_init_time",
    ):
        side_tables.member_features(spark, str(tmp_path))


def test_empty_sum_default_and_count_cap_are_configurable(spark, worked_example):
    features_df = feature_tables.score_minimal(
        spark, worked_example, options=ExportOptions(empty_sum=0)
    )
    assert_same_rows(
        features_df.filter("msno = 'd'"), [("d", 25, 0, None, None, 0, 0, 0.0)]
    )
    totals_df = side_tables.transaction_totals(spark, worked_example, empty_sum=0)
    assert_same_rows(
        totals_df,
        [("a", 0, 278, 0), ("b", 1, 149, 1), ("c", 0, 400, 0), ("d", 1, 0, 0)],
    )
    counts_df = side_tables.transaction_count(spark, worked_example, cap=1).drop(
        "is_churn"
    )
    assert_same_rows(
        counts_df,
        [("a", 2, 1, True), ("b", 2, 1, True), ("c", 1, 1, True), ("d", 0, 0, False)],
    )


def test_backfill_overwrites_only_requested_dates(spark, worked_example, tmp_path):
    first_date = date(2017, 3, 10)
    last_date = date(2017, 3, 31)
    backfill_df = feature_tables.features_backfill(
        spark, worked_example, str(tmp_path), [first_date, last_date]
    )
    assert_same_rows(
        backfill_df.filter(backfill_df.as_of == last_date).drop("as_of"),
        SCORE_MINIMAL.from_folder(spark, worked_example),
    )

    write_rows(
        Path(worked_example), USER_LOGS, [("a", 20170302, 0, 0, 0, 100, 1.0)], "more"
    )
    assert (
        feature_tables.features_backfill(
            spark, worked_example, str(tmp_path), [first_date]
        ).count()
        == 4
    )
    stored_df = spark.read.parquet(str(tmp_path / "features_backfill")).filter(
        "msno = 'a'"
    )
    assert_same_rows(
        stored_df.select("as_of", "days_since_last_trans", "num_unq"),
        [(first_date, 23, 110), (last_date, 16, 15)],
    )
