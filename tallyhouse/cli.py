"""Command-line interface: ``python -m tallyhouse JOB --source FOLDER ...``, with one flag per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException

from tallyhouse.jobs import JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import write_tables
from tallyhouse.streaming.runner import MicroBatchConfig

# Required on the CLI: without these, a job writes its tables to scratch space, which is lost on exit.
DESTINATION_PARAMS = ("target", "namespace")


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, master, output, replace, show = (
        options.pop(key) for key in ("job", "master", "output", "replace", "show")
    )
    spark = build_session(master)
    try:
        result_df = JOBS[name](spark, **build_job_kwargs(options))
        if output:
            write_tables(spark, output, {name: result_df}, replace=replace)
        elif show:
            result_df.show(show, truncate=False)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"tallyhouse {name}: {exc}") from exc


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one job of the warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help=f"write the result to FOLDER/{name}.parquet",
        )
        subparser.add_argument(
            "--replace", action="store_true", help="in place of an earlier result there"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="or print this many rows of it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def build_job_kwargs(options: dict) -> dict:
    """Convert parsed CLI options to the job's keyword arguments."""
    options = dict(options)
    if "interval" in options:
        options["pace"] = MicroBatchConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    if properties_file := options.pop("database_properties", None):
        options["database"] = Database(
            options["database"], json.loads(properties_file.read_text(encoding="utf-8"))
        )
    elif "database" in options:
        options["database"] = Database(options["database"])
    return options


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        param_types = {parameter.annotation, *get_args(parameter.annotation)}
        if MicroBatchConfig in param_types:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
            parser.add_argument(
                "--interval",
                help="keep running, and look for files this often, such as '5 minutes'",
            )
        elif Database in param_types:
            parser.add_argument(flag, metavar="JDBC_URL", required=True)
            parser.add_argument(
                f"{flag}-properties",
                type=Path,
                metavar="JSON_FILE",
                help="such as user and password",
            )
        elif date in param_types:
            _add_date_argument(parser, flag, is_list=parameter.annotation is not date)
        elif bool in param_types:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif scalar_types := param_types & {str, int, float}:
            is_required = parameter.default is parameter.empty or (
                parameter.default is None and name in DESTINATION_PARAMS
            )
            help_text = (
                None
                if is_required or parameter.default is None
                else "default: %(default)s"
            )
            parser.add_argument(
                flag,
                type=scalar_types.pop(),
                required=is_required,
                default=parameter.default,
                help=help_text,
            )


def _add_date_argument(
    parser: argparse.ArgumentParser, flag: str, is_list: bool
) -> None:
    """Add a date flag, ignoring the library's fixed defaults so that scheduled runs don't use stale dates."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if is_list:
        parser.add_argument(flag, nargs="*", default=(), **date_kwargs)
    elif flag == "--today":
        parser.add_argument(
            flag, default=date.today(), help="default: the current date", **date_kwargs
        )
    else:
        parser.add_argument(flag, required=True, **date_kwargs)
