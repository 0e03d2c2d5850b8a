"""Command-line interface: ``python -m tablewright JOB --data-dir DIR``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from tablewright.plans import Job, get_all_jobs
from tablewright.session import build_session
from tablewright.sources.outputs import OutputFolder

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter whose type can be parsed from a string."""
    subparser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    subparser.add_argument(
        "--output-dir", help="folder for the job's outputs and its result"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "output_dir"):
            continue
        arg_types = [
            arg_type
            for arg_type in get_args(parameter.annotation)
            if arg_type not in (NoneType, ...)
        ]
        arg_types = arg_types or [parameter.annotation]
        option = "--" + name.replace("_", "-")
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if arg_types == [bool]:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, **kwargs
            )
        elif len(arg_types) == 1 and arg_types[0] in _PARSERS:
            nargs = "+" if get_origin(parameter.annotation) is tuple else None
            subparser.add_argument(
                option, type=_PARSERS[arg_types[0]], nargs=nargs, **kwargs
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    job, output_dir = jobs[options.pop("job")], options["output_dir"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session()
    result = job(
        spark,
        **{
            name: value
            for name, value in options.items()
            if name in inspect.signature(job).parameters
        }
    )
    if output_dir:
        result = OutputFolder(spark, output_dir).write_table("result", result)
    result.show(truncate=60)
