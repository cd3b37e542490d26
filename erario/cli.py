"""Command-line interface with one subcommand per job and one option per keyword-only parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from erario.catalog import Job, discover_jobs, get_job_summary
from erario.session import build_session


def number_list(text: str) -> tuple[int, ...]:
    """Parse comma-separated integers, e.g. `9998,9999`."""
    return tuple(map(int, text.split(",")))


def text_list(text: str) -> tuple[str, ...]:
    """Parse comma-separated strings, e.g. `C,S`."""
    return tuple(text.split(","))


def range_list(text: str) -> tuple[tuple[int, int], ...]:
    """Parse comma-separated inclusive ranges, e.g. `5800-5824,5850`."""
    bounds = [part.split("-") for part in text.split(",")]
    return tuple((int(part[0]), int(part[-1])) for part in bounds)


def yes_or_no(text: str) -> bool:
    """Parse `yes` or `no` as a boolean."""
    return bool(("no", "yes").index(text))


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, so that passwords stay off the command line."""
    return json.loads(Path(path).read_text())


# Maps each parameter type to its argparse converter and metavar.
OPTION_TYPES = {
    str: (str, "TEXT"),
    str | None: (str, "TEXT"),
    bool: (yes_or_no, "yes|no"),
    int: (int, "N"),
    float: (float, "X"),
    Decimal: (Decimal, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH:MM]"),
    Sequence[int]: (number_list, "N,N"),
    Sequence[str]: (text_list, "A,B"),
    tuple[tuple[int, int], ...]: (range_list, "N-N,N"),
    Mapping[str, str]: (json_file, "FILE.json"),
}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="erario", description="Run one of the tax administration's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        command = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        command.add_argument(
            "data_dir", help="the folder with the input tables, or catalog:<database>"
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, a preview is shown",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        for option in _iter_cli_options(job):
            converter, metavar = OPTION_TYPES[option.annotation]
            required = option.default is inspect.Parameter.empty
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {'now' if option.name == 'run_time' else option.default}"
                ),
            )
    return parser


def build_job_kwargs(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed options. `run_time` defaults to the current time."""
    options = {"run_time": datetime.now(), **options}
    kwargs = {}
    for parameter in _get_keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            names = (field.name for field in dataclasses.fields(parameter.annotation))
            kwargs[parameter.name] = parameter.annotation(
                **{name: options[name] for name in names if name in options}
            )
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = discover_jobs()
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)

    job = jobs[options.job]
    result_df = job(
        build_session(options.master),
        options.data_dir,
        **build_job_kwargs(job, vars(options)),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _iter_cli_options(job: Job) -> Iterator[inspect.Parameter]:
    """Yield a job's keyword-only parameters, expanding dataclass parameters into their fields."""
    for parameter in _get_keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            yield from inspect.signature(parameter.annotation).parameters.values()
        else:
            yield parameter
