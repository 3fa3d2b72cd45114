"""Test that jobs fully expressible in SQL match their reference queries."""

from importlib import resources

import pytest

from clientela.llm.jobs import JOBS
from tests.comparison import assert_matches_sql, connect_duckdb

# The pairwise word comparison is too slow beyond the smallest scale factor.
JOB_SCALE_FACTORS = {
    "archived_pages": "sf0.01",
    "benchmark_search": "sf0.01",
    "spelling_variants": "sf0.001",
}


@pytest.mark.parametrize("name", JOB_SCALE_FACTORS)
def test_job_matches_reference_sql(spark, sample_tables, name):
    data_dir = str(sample_tables / JOB_SCALE_FACTORS[name])
    query = (resources.files("clientela.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    assert_matches_sql(JOBS[name](spark, data_dir), connect_duckdb(data_dir), query)
