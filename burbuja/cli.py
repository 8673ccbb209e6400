"""Command-line interface: ``python -m burbuja JOB SOURCE [--out-dir DIR] [job options]``."""

import argparse
import inspect
import logging
import os
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from burbuja.jobs import find_jobs
from burbuja.session import build_session

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "BURBUJA_JDBC_USER", "password": "BURBUJA_JDBC_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result as Parquet."""
    jobs = find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, result_path, n_rows = (
        options.pop(key) for key in ("job", "result", "show")
    )
    parameters = inspect.signature(jobs[job_name]).parameters
    if "properties" in parameters:
        credentials = {
            key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
        }
        options["properties"] = {
            key: value for key, value in credentials.items() if value
        }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("burbuja").setLevel(logging.INFO)
    if "out_dir" in parameters and "out_dir" not in options:
        logging.warning(
            "without --out-dir, the tables of %s last only for this run", job_name
        )
    result_df = jobs[job_name](build_session(job_name), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(n_rows, truncate=40)


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="burbuja", description="Run a sales warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="folder that holds the input tables")
        subparser.add_argument(
            "--result", help="new folder to save the result in, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "properties":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    help=f"default: {_format_default(parameter.default)}",
                    **_argument_options(parameter.annotation),
                )
    return parser


def _format_default(value: object) -> str:
    return " ".join(map(str, value)) if isinstance(value, tuple) else str(value)


def _argument_options(annotation: object) -> dict:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _argument_options(type_args[0])
    if origin in (tuple, Sequence):
        return {
            **_argument_options(type_args[0]),
            "nargs": len(type_args) if origin is tuple else "+",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}
