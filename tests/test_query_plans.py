"""Test the physical plan properties (scans, shuffles, pruning) that determine job cost on very large tables."""

import re

import pytest
from pyspark.sql.functions import input_file_name

from churnloom.features.tables import FEATURE_TABLES, SCORE_MINIMAL
from churnloom.plans import audits, column_rules, extracts, normalization, profiles
from churnloom.sources.deliveries import PAYMENT_FEED
from churnloom.sources.hashed_table import HashedTable
from tests.helpers import physical_plan, settings


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield


@pytest.mark.parametrize("table", FEATURE_TABLES, ids=lambda table: table.name)
def test_feature_table_scans_and_shuffles_each_input_once_without_python_udfs(
    spark, tiny, table
):
    plan = physical_plan(table.from_folder(spark, tiny))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(msno")
        == 4
    )
    assert "partial_count(log_date" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_score_minimal_prunes_unused_columns(spark, tiny):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*?)>",
            physical_plan(SCORE_MINIMAL.from_folder(spark, tiny)),
        )
    ) == {
        "msno:string",
        "msno:string,bd:bigint",
        "msno:string,payment_plan_days:bigint,actual_amount_paid:bigint,transaction_date:bigint",
        "msno:string,log_date:bigint,num_unq:bigint,total_secs:double",
    }


def test_key_filter_is_pushed_down_to_every_scan(spark, tiny):
    plan = physical_plan(
        extracts.select_columns(spark, tiny).filter("msno = 'someone'")
    )
    assert plan.count("EqualTo(msno,someone)") == 4


@pytest.mark.parametrize(
    "job",
    [normalization.standardize, normalization.sigma_clip, column_rules.derive_columns],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny, job):
    assert "Exchange" not in physical_plan(job(spark, tiny))


@pytest.mark.parametrize(
    "job, inputs", [(audits.tied_payment_audit, 2), (profiles.churn_by_segment, 4)]
)
def test_reports_reuse_subscriber_partitioning(spark, tiny, job, inputs):
    assert (
        physical_plan(job(spark, tiny)).count("Exchange hashpartitioning(msno")
        == inputs
    )


def test_cohort_coverage_scans_each_table_once_for_keys_only(spark, tiny):
    plan = physical_plan(audits.cohort_coverage(spark, tiny))
    assert re.findall("ReadSchema: struct<(.*?)>", plan) == ["msno:string"] * 5


def test_csv_line_is_parsed_once_for_all_validation_checks(spark, tiny):
    plan = physical_plan(
        PAYMENT_FEED.accepted(PAYMENT_FEED.parse(PAYMENT_FEED.read(spark, tiny)))
    )
    assert plan.count("regexp_extract_all") == len(["header", "line"])


def test_small_batch_lookup_prunes_static_table_partitions(spark, tmp_path):
    table = HashedTable.write(
        spark.range(1000).selectExpr("id", "2 * id AS value"),
        str(tmp_path / "table"),
        "id",
    )
    candidates_df = table.candidates(table.open(spark), spark.range(7, 8))
    assert re.search(
        r"PartitionFilters: \[[^\]]*key_part", physical_plan(candidates_df)
    )
    assert (7, 14) in candidates_df.collect()
    assert candidates_df.select(input_file_name()).distinct().count() == 1 < table.parts
