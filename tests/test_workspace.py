import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from churnloom.session import changed_settings, run_concurrently
from churnloom.storage import files
from churnloom.storage.workspace import (
    IterationCheckpointer,
    cached,
    get_job_folder,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
    eager_shuffle_cleanup,
)
from tests.helpers import Stop


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists() and path.parent.parent.exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(3, numPartitions=1))
    (file_uri,) = first_df.inputFiles()
    assert checkpointer.materialize(first_df.union(first_df)).count() == 6
    assert not Path(file_uri.removeprefix("file://")).parent.exists()


def test_eager_cleanup_deletes_shuffle_files_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(100).repartition(4, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    repartitioned_df = materialized_df.repartition(4, "id")
    assert (
        len(repartitioned_df.collect()) == 100 and list_shuffle_files() - files_before
    )


def test_changed_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.churnloom.unheardOf": "1"}
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    with pytest.raises(Stop), changed_settings(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
        raise Stop
    assert {name: spark.conf.get(name, None) for name in overrides} == original_settings


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_output_dir_with_glob_pattern_is_rejected(spark):
    with pytest.raises(ValueError, match="as a pattern"):
        get_job_folder(spark, "results/*", "scores")


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(Stop), cached(spark.range(3), eager=True) as df:
        raise Stop
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark,
            [spark.range(5).count, lambda: sc.getLocalProperty("spark.jobGroup.id")],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [5, "nightly"]


def test_write_text_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    for text in ("a rather long first text", "größe"):
        files.write_text(spark, path, text)
        assert files.read_text(spark, path) == text
    assert [file.name for file in (tmp_path / "new").glob("[!.]*")] == ["note.json"]
