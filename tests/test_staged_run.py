from pathlib import Path

import pytest

from churnloom.plans.scoring import score_cohort
from churnloom.plans.staged_run import churn_run
from churnloom.schemas import MEMBERS, PAYMENTS, USER_LOGS
from tests.helpers import Stop, write_rows


def first_rerun_stage(spark, input_dir, output_dir, **options) -> str:
    def fail_with_stage_name(stage, _):
        raise Stop(stage)

    with pytest.raises(Stop) as exc_info:
        churn_run(
            spark,
            str(input_dir),
            str(output_dir),
            check=fail_with_stage_name,
            **options,
        )
    return str(exc_info.value)


def test_new_input_files_invalidate_persisted_stages(spark, worked_example, tmp_path):
    def fail_after_first_stage(stage, _):
        if stage != "train_encoded":
            raise Stop

    with pytest.raises(Stop):
        churn_run(spark, worked_example, str(tmp_path), check=fail_after_first_stage)
    assert first_rerun_stage(spark, worked_example, tmp_path) == "normalize_train"
    write_rows(
        Path(worked_example), USER_LOGS, [("a", 20170302, 0, 0, 0, 100, 1.0)], "more"
    )
    assert first_rerun_stage(spark, worked_example, tmp_path) == "train_encoded"


@pytest.mark.parametrize("key, outsiders", [("a", 0), ("z", 25_000)])
def test_duplicate_key_inside_or_outside_cohort_fails_before_writing(
    spark, worked_example, tmp_path, key, outsiders
):
    write_rows(Path(worked_example), MEMBERS, [(key, 31, "male", 7, 20170101)], "again")
    for table in (MEMBERS, PAYMENTS, USER_LOGS):
        nulls = [None] * (len(table.columns) - 1)
        write_rows(
            Path(worked_example),
            table,
            [(f"other{index}", *nulls) for index in range(outsiders)],
            "others",
        )
    with pytest.raises(ValueError, match="members has 0 null and 1 repeated keys"):
        churn_run(spark, worked_example, str(tmp_path))
    assert not (tmp_path / "churn_run").exists()
