"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

import hopweave
from hopweave.errors import HopweaveError
from hopweave.plans import (
    batches,
    estimates,
    evaluation,
    experiments,
    files,
    graphs,
    neighborhoods,
    profiles,
    scores,
    steps,
    streams,
    training,
    updates,
)
from hopweave.session import build_session
from hopweave.storage import prepare_output_folder

JOB_MODULES = (
    files,
    graphs,
    profiles,
    estimates,
    neighborhoods,
    batches,
    steps,
    training,
    experiments,
    scores,
    evaluation,
    updates,
    streams,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the job specified on the command line and return the exit code."""
    args = (parser or build_job_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hopweave").setLevel(logging.INFO)
    try:
        run(build_session(), args).show(args.show, truncate=40)
    except HopweaveError as error:
        print(f"hopweave: {error}", file=sys.stderr)
        return 1
    return 0


def build_job_parser(
    jobs: Mapping[str, Job] = JOBS,
    program: str = "hopweave",
    description: str = hopweave.__doc__,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        job_description = inspect.getdoc(job).replace("``", "'")
        summary = job_description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=job_description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables or files")
        subparser.add_argument(
            "output_dir", nargs="?", help="folder for the outputs and the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for param in _get_keyword_params(job):
            _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job, writing its result to ``result`` in the output directory if one is given."""
    output = prepare_output_folder(spark, args.output_dir) if args.output_dir else None
    result_df = args.job(spark, args.data_dir, **get_job_options(args))
    return (output / "result").write_table(result_df) if output else result_df


def get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Return the selected job's keyword arguments from the parsed command line."""
    job, values = args.job, vars(args)
    options = {
        param.name: _get_option_value(param.name, param.default, values)
        for param in _get_keyword_params(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output_dir
    return options


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if param.kind is param.KEYWORD_ONLY]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for a parameter, or one option per field if its default is a dataclass."""
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        value_type = (get_args(annotation) or [annotation])[0]
        nargs = "+" if isinstance(default, tuple) else None
        parser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=help_text
        )


def _get_option_value(name: str, default: Any, values: Mapping[str, Any]) -> Any:
    if dataclasses.is_dataclass(default):
        fields = {
            key: _get_option_value(key, value, values)
            for key, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    return tuple(values[name]) if isinstance(default, tuple) else values[name]
