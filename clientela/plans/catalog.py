"""Job registry and the reference SQL definition of each job."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from clientela.plans import (
    attributes,
    audiences,
    consent,
    loads,
    marts,
    predictions,
    privacy,
    quality,
    relationships,
    reports,
    streams,
)

Job = Callable[..., DataFrame]

AREAS = (
    consent,
    loads,
    streams,
    quality,
    privacy,
    attributes,
    marts,
    audiences,
    reports,
    relationships,
    predictions,
)

JOBS: dict[str, Job] = {
    name: getattr(area, name) for area in AREAS for name in area.__all__
}


def get_sql_definition(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the raw tables, or ``None`` if it has no SQL equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        with_shared_terms(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_terms(query: str) -> str:
    """Build a complete statement by prepending the definitions in ``shared_terms.sql`` to ``query``."""
    shared_sql = (resources.files(__package__) / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"
