"""Tests that each job or batch cleans up its own scratch directories on exit, and nothing else."""

from pathlib import Path
from threading import Thread

import pytest

from milepost.parallel import run_concurrently
from milepost.plans.imports import award_file_import
from milepost.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    materialize_to_parquet,
)
from milepost.sources.tables import KeyedTable
from milepost.streaming.registration import stream_daily_log_counts
from tests.college import College


@pytest.fixture
def new_folders(spark):
    """Return a function that lists the scratch directories added since the test started."""
    checkpoint_dirs = get_checkpoint_dir(spark), spark.sparkContext.getCheckpointDir()

    def list_scratch_dirs():
        return {
            path
            for root in checkpoint_dirs
            for path in Path(root.removeprefix("file:")).iterdir()
        }

    initial_dirs = list_scratch_dirs()
    return lambda: list_scratch_dirs() - initial_dirs


def test_scope_cleans_up_across_its_threads_on_failure(spark, new_folders):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: materialize_to_parquet(spark.range(3)),
            lambda: materialize(spark.range(3)),
        )
        assert len(new_folders()) == 2
        raise ZeroDivisionError
    assert not new_folders()


def test_scope_preserves_directories_of_outer_scopes_and_other_jobs(spark, new_folders):
    other_job_dfs = []
    other_job = Thread(
        target=lambda: other_job_dfs.append(materialize_to_parquet(spark.range(5)))
    )
    with scratch_scope(spark):
        outer_df = materialize(spark.range(3))
        with scratch_scope(spark):
            materialize_to_parquet(outer_df)
            other_job.start()
            other_job.join()
        assert (outer_df.count(), len(new_folders())) == (3, 2)
    assert (other_job_dfs[0].count(), len(new_folders())) == (5, 1)


def test_job_cleans_up_scratch_space_and_result_stays_readable(
    spark, tmp_path, new_folders
):
    college = College()
    college.point_file(1, "S1,AHS,A,20171")
    loaded_df = award_file_import(
        spark, college.write(tmp_path / "in"), tmp_path / "out"
    )
    assert (loaded_df.count(), new_folders()) == (1, set())


def test_scratch_space_does_not_grow_across_micro_batches(
    spark, tmp_path, new_folders, monkeypatch
):
    college = College()
    dir_counts = []
    original_merge = KeyedTable.merge
    for i in range(4):
        college.log(f"student {i}", "1", "A", 20160901)
        source = college.write(tmp_path / "in", followed="class_log")

    def spy_merge(table, *args):
        dir_counts.append(len(new_folders()))
        original_merge(table, *args)

    monkeypatch.setattr(KeyedTable, "merge", spy_merge)
    assert (
        stream_daily_log_counts(spark, source, tmp_path / "out", batches=50)
        .first()
        .entries
        == 4
    )
    assert len(dir_counts) >= 4 and len(set(dir_counts)) == 1
    assert not new_folders()
