import pytest

from churnloom.plans import csv_jobs, merges
from churnloom.schemas import PAYMENT_CSV, PAYMENTS
from churnloom.sources.deliveries import PAYMENT_FEED
from churnloom.storage.workspace import create_local_dataframe
from churnloom.streaming.payments import stream_csv_ingest
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_sql_spec,
    settings,
    write_rows,
)
from tests.inputs import MEMBER_FILES, PAYMENT_FILES, to_line_rows, write_files


def test_each_line_gets_first_matching_verdict(spark):
    lines_df = create_local_dataframe(
        spark, to_line_rows(PAYMENT_FILES), PAYMENT_CSV.ddl
    )
    verdicts = {
        (row.file_name[:2], row.line_no): row.verdict
        for row in PAYMENT_FEED.parse(lines_df).collect()
    }
    assert [verdicts["p1", line_no] for line_no in range(1, 21)] == [
        "header",
        *["accepted"] * 2,
        "empty",
        *["accepted"] * 3,
        "bad_number",
        *["field_count"] * 2,
        *["bad_quoting"] * 3,
        "no_key",
        *["bad_number"] * 5,
        "field_count",
    ]
    assert [verdicts[name, 2] for name in ("p4", "p5", "p6")] == [
        "no_header",
        "no_header",
        "no_key",
    ]


@pytest.mark.parametrize("block_bytes", [200, 1500])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, block_bytes):
    write_files(tmp_path / "payment_csv", PAYMENT_FILES, line_end="\r\n")
    with settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.files.maxPartitionBytes": block_bytes}
    ):
        assert_same_rows(
            PAYMENT_FEED.read(spark, str(tmp_path)), to_line_rows(PAYMENT_FILES)
        )


def test_csv_scan_loads_valid_payments_and_quarantines_rejects(
    spark, awkward, tmp_path
):
    write_files(tmp_path / "inbox", PAYMENT_FILES)
    csv_jobs.csv_scan(spark, str(tmp_path / "inbox"), str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "csv_scan" / name))
        for name in ("table", "quarantine")
    )
    assert_same_rows(accepted_df, run_sql_spec(awkward, "csv_scan"))
    line_keys_df = accepted_df.select("file_name", "line_no").union(
        rejected_df.select("file_name", "line_no")
    )
    assert_same_rows(
        line_keys_df,
        [
            (name, line_no)
            for name, line_no, text in to_line_rows(PAYMENT_FILES)
            if line_no > 1 and text
        ],
    )


def test_member_files_load_with_and_without_index_column(spark, tmp_path):
    write_files(tmp_path, MEMBER_FILES)
    assert_same_rows(
        csv_jobs.csv_scan_indexed(spark, str(tmp_path)).drop("file_name"),
        [
            (2, "k1", 20, "female", 7, 20150101),
            (3, "k1", 21, ' Ma"le, ', 7, 20150101),
            (4, "newcomer", None, None, None, 20170229),
            (6, "k75", 99, "ｍａｌｅ", 3, 20160101),
            (2, "k75", None, "female", None, None),
            (3, "hot", 44, None, None, None),
        ],
    )


def test_same_file_name_in_different_directories_does_not_collide(spark, tmp_path):
    landing_dir = tmp_path / "in put" / "payment_csv"
    job_args = spark, str(landing_dir.parent), str(tmp_path)
    write_rows(landing_dir.parent, PAYMENTS, [])
    deliveries = {
        "day=1": ["msno,payment_plan_days,actual_amount_paid", "a,30,100"],
        "late/day 2": ["msno,actual_amount_paid,payment_plan_days", "a,149,30"],
    }
    for subdir, lines in deliveries.items():
        write_files(landing_dir / subdir, {"p.csv": lines})
        ledger_df = stream_csv_ingest(*job_args)
        merged_df = merges.payment_summary_merge(*job_args)

    loaded_df = csv_jobs.csv_scan(spark, str(landing_dir))
    expected = [("day=1/p.csv", 2, 30, 100), ("late/day 2/p.csv", 2, 30, 149)]
    assert_same_rows(
        loaded_df.select(
            "file_name", "line_no", "payment_plan_days", "actual_amount_paid"
        ),
        expected,
    )
    assert_same_rows(
        ledger_df.select("file_name", "amount_paid"),
        [(name, paid) for name, *_, paid in expected],
    )
    assert_same_rows(
        merged_df.select("msno", "actual_amount_paid", "new_rows"), [("a", 249, 2)]
    )
