"""Tests for running jobs from the command line."""

import pytest

from milepost.cli import build_parser, main
from milepost.jobs import JOBS
from milepost.sources.outputs import Outputs
from tests.college import College
from tests.results import to_row_counts, rows


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_passes_options_to_job_and_policy(spark, tmp_path):
    college = College()
    college.add("point_catalog", "WELD", "XX", "A", 1, "4800000000", "20101", "", "")
    college.passes("ann", "WELD", term="20162")
    path_args = [
        "--source",
        college.write(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]

    options = ["--run-term", "20162", "--direct-programs", "XX=4800000000"]
    assert main(["direct_awards", *path_args, *options]) == 0
    result_df = Outputs(spark, tmp_path / "out").table("results/direct_awards").read()
    assert rows(result_df, "stdnt_id", "program") == to_row_counts(("ann", "XX"))
    assert main(["direct_awards", *path_args, "--run-term", "20164"]) == 1
