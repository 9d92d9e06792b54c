"""CLI: `python -m dwellmark JOB --data-dir DIR [options]`. Options are generated from each job's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from dwellmark.catalog import discover_jobs
from dwellmark.session import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def build_parser(available: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. String parameters are passed as is; others are parsed as JSON."""
    parser = argparse.ArgumentParser(
        prog="dwellmark", description="Run a job on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--write",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=(
                    str
                    if str in (parameter.annotation, *get_args(parameter.annotation))
                    else json.loads
                ),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    """Run one of the `available` jobs (the home-sales jobs by default) and print the first rows of its result."""
    options = vars(build_parser(available).parse_args(argv))
    job_name, master, num_rows, output_path = (
        options.pop(option) for option in ("job", "master", "show", "write")
    )
    spark = build_session(master)
    result_df = (available or discover_jobs())[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=False)
