"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from reelmill.jobs import JOBS
from reelmill.operators.extraction import Field, Specification
from reelmill.plans.catalogue import PublicationError
from reelmill.session import build_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job, show or save its result, and return the exit code."""
    options = vars(_parser(jobs).parse_args(argv))
    job_name, master, result_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save_result", "show")
    )
    try:
        result_df = jobs[job_name](build_session(master), **options)
    except (OSError, ValueError, PublicationError) as error:
        print(f"reelmill {job_name}: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=40)
    return 0


def read_specification(path: str) -> Specification:
    """Load a field specification from a JSON file that maps column names to `Field` attributes."""
    try:
        return {
            name: Field(**attributes)
            for name, attributes in json.loads(Path(path).read_text("utf-8")).items()
        }
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Film catalogue jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of input tables, or the job's one input"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="else print this many rows",
        )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.annotation == Specification:
        return {
            "type": read_specification,
            "default": parameter.default,
            "metavar": "JSON_FILE",
        }
    if parameter.default is None:
        return {}
    return {
        "type": type(parameter.default),
        "default": parameter.default,
        "help": "default: %(default)s",
    }
