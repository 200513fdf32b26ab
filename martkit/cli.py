"""Run a job from the command line. Keyword-only job parameters are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from martkit.jobs import JOBS, STREAMING_JOBS, MAINTENANCE_JOBS
from martkit.mart.store import Mart
from martkit.pharmacy.dataset import Sizes
from martkit.session import build_session
from martkit.sources.adapters import read_catalog_source
from martkit.sources.inputs import Source, read_stream
from martkit.sources.tables import Database
from martkit.streaming.alerts import read_instalment_events

_CATALOG_PREFIX = "catalog:"
_SOURCE_HELP = (
    f"folder with one <table>.parquet per table, or {_CATALOG_PREFIX}<database>"
)

_OPTION_FORMATS = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    int | str: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    Decimal | int: {"type": Decimal},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sizes
    | None: {"type": lambda staff: Sizes.for_staff(int(staff)), "metavar": "STAFF"},
}


def _parse_source(spark: SparkSession, text: str) -> Source:
    if text.startswith(_CATALOG_PREFIX):
        return read_catalog_source(spark, text.removeprefix(_CATALOG_PREFIX))
    return text


def _stream_argument(table: str) -> tuple[str, Callable]:
    return f"folder in which {table} files arrive", lambda s, folder: read_stream(
        s, folder, table
    )


# Positional job parameter -> (help text, converter taking the session and the raw CLI string).
_ARGUMENTS = {
    "source": (_SOURCE_HELP, _parse_source),
    "lookups": (_SOURCE_HELP, _parse_source),
    "headers": _stream_argument("documento"),
    "lines": _stream_argument("detadoc"),
    "customers": _stream_argument("cliente"),
    "events": (
        "folder in which announcements and payments arrive",
        read_instalment_events,
    ),
    "delivery": (
        "folder with a subfolder of files per table",
        lambda spark, folder: folder,
    ),
    "mart": ("folder of the mart", Mart),
    "database": ("folder of the database to write to", Database),
    "folder": ("folder to write to", lambda spark, folder: folder),
    "location": ("folder of the database", lambda spark, folder: folder),
    "table": ("name of the table", lambda spark, name: name),
    "day": ("date, as YYYY-MM-DD", lambda spark, day: date.fromisoformat(day)),
    "size": ("number of rows", lambda spark, size: int(size)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (JOBS | MAINTENANCE_JOBS | STREAMING_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_FORMATS[parameter.annotation],
                )
            else:
                subparser.add_argument(
                    parameter.name, help=_ARGUMENTS[parameter.name][0]
                )
        if name not in STREAMING_JOBS:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet; default: print 20 rows",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job to completion."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job = (JOBS | MAINTENANCE_JOBS | STREAMING_JOBS)[args["job"]]
    job_kwargs = {
        parameter.name: args[parameter.name] for parameter in _get_job_parameters(job)
    }
    for name in job_kwargs.keys() & _ARGUMENTS.keys():
        job_kwargs[name] = _ARGUMENTS[name][1](spark, job_kwargs[name])
    if args["job"] in STREAMING_JOBS:
        job(**job_kwargs).awaitTermination()
    elif args["output"]:
        job(spark, **job_kwargs).write.parquet(args["output"])
    else:
        job(spark, **job_kwargs).show(truncate=50)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]
