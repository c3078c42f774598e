import pytest

from churnloom.features.tables import TRAIN_ENCODED, TRAIN_FOREST, History
from churnloom.functions.dates import AS_OF
from churnloom.plans.csv_run import _write_features
from churnloom.plans.lasso_jobs import lasso_cv
from churnloom.plans.scoring import score_cohort
from churnloom.sources.csv_files import read_csv_export
from churnloom.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_training_tables_share_a_single_join(
    spark, worked_example, tmp_path, monkeypatch
):
    training_rows, calls = History.training_rows, []
    monkeypatch.setattr(
        History,
        "training_rows",
        lambda *args: calls.append(args) or training_rows(*args),
    )
    _write_features(spark, worked_example, f"{tmp_path}/out", AS_OF)
    assert len(calls) == 1
    for table in (TRAIN_ENCODED, TRAIN_FOREST):
        expected_df = table.from_folder(spark, worked_example)
        assert_same_rows(
            read_csv_export(spark, f"{tmp_path}/out/{table.name}", expected_df.schema),
            expected_df,
        )
