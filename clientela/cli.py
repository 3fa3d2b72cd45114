"""Command-line interface to list jobs, run a job, or ingest landed files in daily batch or streaming mode."""

import argparse
import inspect
import json
import logging
import sys
import traceback
from collections.abc import Sequence
from dataclasses import is_dataclass
from datetime import date
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession

from clientela.functions.dates import require_month_start
from clientela.plans.catalog import AREAS, JOBS, Job
from clientela.plans.consent.jobs import FILE_NAME, consent_file_feed
from clientela.plans.consent.run import (
    ConsentRunner,
    RunStoppedError,
    resolve_run_period,
)
from clientela.plans.consent.store import ConsentStore
from clientela.plans.streams.loads import (
    ingest_consent_files,
    follow_payments,
    follow_terminals,
)
from clientela.session import build_session
from clientela.sources.feed import Feed
from clientela.sources.tables import read_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import job_folder

# Command-line arguments are visible in the process list, so secret keys can only be passed from Python.
_RESERVED_JOB_PARAMS = ("spark", "data_dir", "keys")

_STREAMING_TABLES = {"payments": follow_payments, "terminals": follow_terminals}
_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clientela").setLevel(logging.INFO)
    return arguments.command(arguments)


def parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into job arguments: dates as ISO 8601, strings unchanged, other types as JSON."""
    parameters = inspect.signature(job).parameters
    allowed_names = [name for name in parameters if name not in _RESERVED_JOB_PARAMS]
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in allowed_names:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(allowed_names) or 'none'}"
            )
        try:
            value = _parse_value(raw_value, parameters[name].annotation)
            job_kwargs[name] = (
                require_month_start(value) if name.endswith("month") else value
            )
        except (TypeError, ValueError) as error:
            raise ValueError(f"cannot read {assignment!r}: {error}") from error
    return job_kwargs


def _parse_value(raw_value: str, annotation: type) -> object:
    accepted_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if date in accepted_types:
        return date.fromisoformat(raw_value)
    if str in accepted_types:
        return raw_value
    return (
        annotation(**json.loads(raw_value))
        if is_dataclass(annotation)
        else json.loads(raw_value)
    )


def _create_spark_session(master: str | None, database: str | None) -> SparkSession:
    """Create a Spark session, using the Hive metastore if a database is given so that it persists across runs."""
    return build_session(
        master, {"spark.sql.catalogImplementation": "hive"} if database else None
    )


def _list_jobs(_: argparse.Namespace) -> int:
    for area in AREAS:
        print(f"\n{area.__doc__}")
        for name in area.__all__:
            print(f"  {name:<30} {JOBS[name].__doc__.splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.job]
    try:
        job_kwargs = parse_job_arguments(job, arguments.set)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    spark = _create_spark_session(arguments.master, job_kwargs.get("database"))
    with job_folder(spark):
        result_df = job(spark, arguments.data, **job_kwargs)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=40)
    return 0


def _create_consent_feed(spark: SparkSession, arguments: argparse.Namespace) -> Feed:
    return consent_file_feed(
        spark, arguments.landing, arguments.file_name, _LINE_ENDINGS[arguments.line_end]
    )


def _run_consent(arguments: argparse.Namespace) -> int:
    try:
        run_period = resolve_run_period(arguments.start, arguments.end, arguments.date)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    spark = _create_spark_session(arguments.master, arguments.database)
    runner = ConsentRunner(
        _create_consent_feed(spark, arguments),
        read_table(spark, arguments.data, "party_identity"),
        Warehouse.open(spark, arguments.database),
    )
    try:
        runner.run(run_period, arguments.attempt)
    except RunStoppedError as error:
        if error.__cause__:
            traceback.print_exception(error.__cause__)
        print(error, file=sys.stderr)
        return 1
    return 0


def _follow(arguments: argparse.Namespace) -> int:
    spark = _create_spark_session(arguments.master, arguments.database)
    warehouse = Warehouse.open(spark, arguments.database)
    if arguments.source == "consents":
        feed = _create_consent_feed(spark, arguments)
        identity_df = read_table(spark, arguments.data, "party_identity")
        ingest_consent_files(
            feed, identity_df, ConsentStore(warehouse), arguments.checkpoint
        )
    else:
        _STREAMING_TABLES[arguments.source](
            arguments.landing, warehouse, arguments.checkpoint
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clientela", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list_jobs
    )

    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--data", required=True, help="folder with the raw tables"
    )
    spark_options.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[spark_options], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a preview is shown",
    )
    run_parser.set_defaults(command=_run_job)

    ingest_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    ingest_options.add_argument(
        "--landing", required=True, help="folder to which the files are delivered"
    )
    ingest_options.add_argument(
        "--file-name",
        default=FILE_NAME,
        help="the consent files' name before their date",
    )
    ingest_options.add_argument(
        "--line-end",
        choices=_LINE_ENDINGS,
        default="lf",
        help="how the consent files end their lines",
    )
    ingest_options.add_argument(
        "--database", required=True, help="database of the loaded tables"
    )

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[ingest_options],
        help="load whatever files have newly arrived",
    )
    follow_parser.add_argument("source", choices=["consents", *_STREAMING_TABLES])
    follow_parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the load records its progress",
    )
    follow_parser.set_defaults(command=_follow)

    consent_parser = subparsers.add_parser(
        "consent", parents=[ingest_options], help="run the daily consent job"
    )
    consent_parser.add_argument(
        "--date", type=date.fromisoformat, help="the one run date; by default today"
    )
    consent_parser.add_argument(
        "--start", type=date.fromisoformat, help="first run date of a range"
    )
    consent_parser.add_argument(
        "--end", type=date.fromisoformat, help="last run date of a range"
    )
    consent_parser.add_argument(
        "--attempt", type=int, default=1, help="number of this attempt, for the run log"
    )
    consent_parser.set_defaults(command=_run_consent)
    return parser
