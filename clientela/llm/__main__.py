"""Run a corpus job on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from clientela.llm.jobs import JOBS
from clientela.session import build_session
from clientela.sources.workspace import job_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m clientela.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.master)
    with job_folder(spark):
        JOBS[arguments.job](spark, arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
