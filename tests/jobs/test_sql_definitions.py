"""Tests that every job with a SQL definition matches it on tables containing edge-case rows."""

import pytest

from clientela.plans.catalog import JOBS, get_sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, data_dir, sql, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, sql, get_sql_definition(JOBS[name]))
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
