"""Tests for the command-line interface of the corpus jobs."""

import inspect

import pytest

from hopweave import cli
from hopweave.llm.cli import JOBS, build_parser
from hopweave.llm.corpus import SCHEMAS
from hopweave.session import create_small_df
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_is_listed_in_help_and_uses_signature_defaults(job):
    parser = build_parser()
    assert job.__name__ in parser.format_help()
    parameters = inspect.signature(job).parameters
    options = cli.get_job_options(parser.parse_args([job.__name__, "somewhere"]))
    assert options == {key: parameters[key].default for key in list(parameters)[2:]}


def test_run_passes_option_to_operator_and_writes_result(spark, tmp_path, output):
    rows = [(1, "a\nb\nc", None, None, None), (2, "a\nb\nd", None, None, None)]
    data_dir = tmp_path / "corpus"
    create_small_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    argv = ["remove_repeated_lines", str(data_dir), output.path, "--window-lines", "2"]
    cli.run(spark, build_parser().parse_args(argv))
    result_df = spark.read.parquet((output / "result").path)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (2, "d"),
    ]
