"""Tests for the command-line interface."""

import inspect
import json

import numpy as np
import pytest

from hopweave import cli
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_has_help_and_defaults_match_signature(name, capsys):
    parser = cli.build_job_parser()
    with pytest.raises(SystemExit, match="0"):
        parser.parse_args([name, "--help"])
    assert "data_dir" in capsys.readouterr().out
    parameters = inspect.signature(cli.JOBS[name]).parameters
    options = cli.get_job_options(parser.parse_args([name, "somewhere"]))
    assert options == {key: parameters[key].default for key in list(parameters)[2:]}


def test_writes_result_to_output_dir(spark, odd_dir, output):
    argv = [
        "approx_degree_quantiles",
        odd_dir,
        output.path,
        "--per-milles",
        "100",
        "200",
    ]
    assert cli.main(argv) == 0
    assert collect_sorted_rows(
        spark.read.parquet((output / "result").path), "per_mille"
    ) == [(100,), (200,)]


def test_known_error_prints_one_line_and_exits_nonzero(spark, odd_dir, capsys):
    assert cli.main(["score_nodes", odd_dir, "--model", "absent"]) == 1
    assert capsys.readouterr().err == "hopweave: there is no stored model 'absent'\n"


@pytest.mark.parametrize(
    ("folder", "missing"), [(".", "table"), ("typo", "data folder")]
)
def test_error_message_names_missing_input(spark, tmp_path, capsys, folder, missing):
    assert cli.main(["link_profile", str(tmp_path / folder)]) == 1
    assert capsys.readouterr().err.startswith(
        f"hopweave: there is no {missing} {tmp_path}"
    )
