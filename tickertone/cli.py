"""Command-line interface: `python -m tickertone JOB --input DIR --output DIR [options]`.

A job's options are derived from its function's keyword arguments. Config dataclasses expand to one option per field.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta
from typing import Any, get_args, get_origin, get_type_hints

import pandas as pd
from pyspark.sql import SparkSession

from tickertone.jobs import JOBS
from tickertone.session import build_session
from tickertone.sources.csv_files import suppress_header_warnings
from tickertone.sources.left_out import reporting_left_out
from tickertone.sources.sinks import write_table

_POSITIONAL_PARAMS = ("spark", "input_dir", "output_dir")


def date_or_timestamp(text: str) -> date:
    """Parse a date like `2019-03-01` or a timestamp like `2019-03-01 10:15:00`."""
    return (
        date.fromisoformat(text)
        if len(text) <= len("2019-03-01")
        else datetime.fromisoformat(text)
    )


def duration(text: str) -> timedelta:
    """Parse a duration like `1D`, `12h` or `30min`."""
    return pd.Timedelta(text).to_pytimedelta()


def duration_or_calendar_step(text: str) -> timedelta | str:
    """Parse a fixed duration, or validate a pandas offset alias like `B` or `MS` and return it unchanged."""
    offset = pd.tseries.frequencies.to_offset(text)
    return (
        pd.Timedelta(offset).to_pytimedelta()
        if isinstance(offset, pd.offsets.Tick)
        else text
    )


_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date_or_timestamp,
    timedelta: duration,
    timedelta | str: duration_or_calendar_step,
}


def _get_options(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return (name, type, default) for each job option or config dataclass field."""
    type_hints = get_type_hints(target)
    parameters = inspect.signature(target).parameters.values()
    return [
        (param.name, type_hints[param.name], param.default)
        for param in parameters
        if param.name not in _POSITIONAL_PARAMS
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, option_type, default in _get_options(target):
        flag = f"--{name.replace('_', '-')}"
        if is_dataclass(option_type):
            _add_options(parser, option_type)
        elif option_type is bool:
            parser.add_argument(flag, action="store_true")
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True)
        else:
            candidate_types = option_type, *get_args(option_type)
            parser.add_argument(
                flag,
                type=next(
                    (
                        _TYPE_PARSERS[candidate]
                        for candidate in candidate_types
                        if candidate in _TYPE_PARSERS
                    ),
                    str,
                ),
                nargs="+" if Sequence in map(get_origin, candidate_types) else None,
                default=default,
                help=None if default in (None, ()) else "default: %(default)s",
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            option_type(**_build_kwargs(option_type, args))
            if is_dataclass(option_type)
            else getattr(args, name)
        )
        for name, option_type, _ in _get_options(target)
    }


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tickertone", description="Market-news analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "-i",
            "--input",
            required=True,
            help="folder of Parquet tables or exported files",
        )
        subparser.add_argument(
            "-o",
            "--output",
            required=True,
            help="folder in which the outputs are written",
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job. If it takes no `output_dir`, write its result to a table named after the job."""
    job = args.job
    options = _build_kwargs(args.job, args)
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, args.input, args.output, **options)
    else:
        with reporting_left_out(spark, args.output):
            write_table(
                job(spark, args.input, **options), f"{args.output}/{job.__name__}"
            )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job in a new Spark session. Exit with status 1 on missing input or invalid configuration."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    with build_session() as spark:
        suppress_header_warnings(spark)
        try:
            run(spark, args)
        except (FileNotFoundError, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
