"""Command-line interface: ``python -m tillbook <job> --input DIR [--output DIR] [options]``.

Each job's options are generated from its keyword-only parameters.
"""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import JOBS, Job
from tillbook.policy import Policy
from tillbook.session import build_session
from tillbook.sources.books import Books
from tillbook.streaming.runner import Pace


def load_policy(path: str) -> Policy:
    """Load a policy from a TOML file, using defaults for omitted fields."""
    with open(path, "rb") as file:
        return Policy(**tomllib.load(file, parse_float=Decimal))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_HELP_BY_TYPE = {
    Policy: "TOML file of limits and fees",
    timedelta: "in hours; default: %(default)s",
}
_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: hours,
    Policy: load_policy,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, or list, show or compact published tables."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    input_dir = options.pop("input")
    num_rows = options.pop("show")
    spark = build_session(f"tillbook {command}", options.pop("master"))

    if command == "tables":
        books = Books(spark, input_dir)
        for name in sorted(books.published):
            print(name, *books.paths(name), sep="\n    ")
    elif command == "show":
        Books(spark, input_dir).stored(options["table"]).show(num_rows, truncate=False)
    elif command == "compact":
        Books(spark, input_dir).compact(options["table"])
    else:
        if "every" in options:
            options["pace"] = Pace(
                options.pop("files_per_delivery"), options.pop("every")
            )
        _run_job(JOBS[command], spark, input_dir, options.pop("output"), options).show(
            num_rows
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Retail-bank jobs on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the bank's tables")
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )

    commands.add_parser(
        "tables", parents=[common], help="List the published tables' files."
    )
    for name, description in (
        ("show", "Print a table."),
        ("compact", "Merge the parts of a table."),
    ):
        commands.add_parser(name, parents=[common], help=description).add_argument(
            "table"
        )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        command.add_argument(
            "--output", help="folder to publish to; without it nothing is kept"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if param_type is Pace:
        command.add_argument("--files-per-delivery", type=int)
        command.add_argument(
            "--every", help='keep running at an interval such as "5 minutes"'
        )
    elif param_type is bool:
        command.add_argument(flag, action="store_true")
    elif param_type in _PARSERS:
        help_text = _HELP_BY_TYPE.get(param_type, "default: %(default)s")
        command.add_argument(
            flag, type=_PARSERS[param_type], default=parameter.default, help=help_text
        )


def _run_job(
    job: Job, spark: SparkSession, input_dir: str, output_dir: str | None, options: dict
) -> DataFrame:
    """Run a job. If it doesn't publish itself, requested output goes to ``results/<job>``."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    result = job(spark, input_dir, **options)
    if output_dir is None:
        return result
    with Books(spark, output_dir, input_dir).release(job.__name__) as release:
        return release.replace(f"results/{job.__name__}", result).read()
