from datetime import date
from pathlib import Path

import pytest

from churnloom.features.incremental import MemberStore, PaymentSummaryStore
from churnloom.features.tables import SCORE_MINIMAL, History
from churnloom.plans import merges
from churnloom.schemas import (
    LATE_LOGS,
    MEMBER_CSV,
    MEMBERS,
    PAYMENT_CSV,
    PAYMENTS,
    SCORING_COHORT,
    USER_LOGS,
    Table,
)
from churnloom.sources.keyed_table import KeyedTable
from churnloom.sources.tables import read_tables
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import (
    Stop,
    assert_same_rows,
    run_sql_spec,
    read_rows,
    inject_failure_at,
    write_rows,
)

COUNTS = Table("counts", {"key": "string", "count": "bigint"})


def test_upsert_writes_only_change_sets_until_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS, max_change_sets=3)
    expected = {}
    assert not table.exists() and table.read().isEmpty()
    for changes in ({"a": 1, "b": 1}, {"a": 9}, {"a": None, "c": 3}, {}, {"b": 5}):
        snapshot_df = table.read()
        expected_snapshot = list(expected.items())
        table.upsert(create_local_dataframe(spark, changes.items(), COUNTS.ddl))
        expected.update(changes)
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(snapshot_df, expected_snapshot)
    version_types = [
        version.name.split("-")[1] for version in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["full", "changes", "changes", "changes", "full", "changes"]


def test_writer_expires_only_its_own_outdated_versions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), COUNTS).upsert(
        create_local_dataframe(spark, [("a", 0)], COUNTS.ddl)
    )
    table = KeyedTable(spark, str(tmp_path), COUNTS, max_change_sets=1)
    for count in (1, 2, 3):
        table.upsert(create_local_dataframe(spark, [("b", count)], COUNTS.ddl))
        table.expire_own_versions()
    assert sorted(
        int(version.name.split("-")[0]) for version in tmp_path.iterdir()
    ) == [1, 5, 6, 7]
    assert_same_rows(table.read(), [("a", 0), ("b", 3)])


def write_partial_delivery(source_dir, folder, predicate, with_history=False) -> str:
    """Write the delivered files and late records whose number satisfies ``predicate`` to ``folder``; return its path."""
    for table in (PAYMENT_CSV, MEMBER_CSV):
        write_rows(
            folder,
            table,
            [
                line
                for line in read_rows(source_dir, table)
                if predicate(int(line[0][1]))
            ],
        )
    write_rows(
        folder,
        LATE_LOGS,
        [record for record in read_rows(source_dir, LATE_LOGS) if predicate(record[0])],
    )
    for table in (SCORING_COHORT, MEMBERS, PAYMENTS, USER_LOGS) if with_history else ():
        write_rows(folder, table, read_rows(source_dir, table))
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        merges.members_upsert,
        merges.payment_summary_merge,
        merges.log_summary_merge,
        merges.score_features_refresh,
    ],
)
def test_merge_is_exactly_once_despite_reordering_overlap_and_failure(
    spark, awkward, tmp_path, job
):
    output_dir = str(tmp_path / "output")
    out_of_order_dir = write_partial_delivery(
        awkward, tmp_path / "first", lambda number: number % 2 == 0, with_history=True
    )
    all_deliveries_dir = write_partial_delivery(
        awkward, tmp_path / "second", lambda number: True
    )
    first_run_rows = job(spark, out_of_order_dir, output_dir).collect()

    with inject_failure_at(files, "write_text"), pytest.raises(Stop):
        job(spark, all_deliveries_dir, output_dir)
    assert_same_rows(job(spark, out_of_order_dir, output_dir), first_run_rows)

    assert_same_rows(
        job(spark, all_deliveries_dir, output_dir), run_sql_spec(awkward, job.__name__)
    )
    assert len(list((tmp_path / "output" / job.__name__).glob("*/_FINISHED"))) == 3


def test_rejected_lines_are_quarantined_once(spark, awkward, tmp_path):
    for _ in range(2):
        merges.members_upsert(spark, awkward, str(tmp_path))
        merges.payment_summary_merge(spark, awkward, str(tmp_path))
    rejected_members_df = MemberStore(
        spark, str(tmp_path / "members_upsert")
    ).quarantine()
    rejected_payments_df = PaymentSummaryStore(
        spark, str(tmp_path / "payment_summary_merge")
    ).quarantine()
    assert_same_rows(
        rejected_members_df.union(rejected_payments_df),
        run_sql_spec(awkward, "csv_rejects"),
    )


def test_merge_defers_records_received_on_or_after_cutoff(spark, awkward):
    merged_df = merges.log_summary_merge(
        spark, awkward, received_before=date(2017, 4, 8)
    )
    ids_before_cutoff = {
        record[0] for record in read_rows(awkward, LATE_LOGS) if record[1].day < 8
    }
    assert sum(row.late_records for row in merged_df.collect()) == len(
        ids_before_cutoff
    )


def test_features_can_be_built_from_merged_summary(spark, awkward):
    cohort_df, members_df, payments_df = read_tables(
        spark, awkward, SCORING_COHORT, MEMBERS, PAYMENTS
    )
    features_df = SCORE_MINIMAL.build(
        History(members_df, payments_df, merges.log_summary_merge(spark, awkward)),
        cohort_df,
    )
    usage_cols = ["msno", "lcount", "num_unq", "total_secs"]
    assert_same_rows(
        features_df.select(*usage_cols),
        run_sql_spec(awkward, "score_features_refresh").select(usage_cols),
    )


def test_upsert_from_empty_landing_directory_is_noop(spark, worked_example):
    (Path(worked_example) / "member_csv").mkdir()
    assert [
        row.merge_action
        for row in merges.members_upsert(spark, worked_example).collect()
    ] == ["kept"] * 4


def test_store_must_be_created_exactly_once(spark, tmp_path):
    store = MemberStore(spark, str(tmp_path))
    empty_df = create_local_dataframe(spark, [], MEMBERS.ddl)
    with pytest.raises(FileNotFoundError):
        store.merge(create_local_dataframe(spark, [], MEMBER_CSV.ddl))
    store.create(empty_df)
    with pytest.raises(FileExistsError):
        store.create(empty_df)
