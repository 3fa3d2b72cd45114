"""Tests that compare approximation and sampling jobs against exact results."""

from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from clientela.business import FIRST_MONTH, REPORT_MONTH
from clientela.functions.dates import Period, shift_month
from clientela.plans.catalog import with_shared_terms
from clientela.plans.quality import (
    period_quantile_drift,
    profile_numeric,
    profile_sample_days,
)
from clientela.plans.reports import (
    customer_overlap_estimates,
    sales_sketch_cube,
    sketch_period_counts,
)
from tests.comparison import rows, connect_duckdb

MONTHS = Period(FIRST_MONTH, REPORT_MONTH).months()


def index_by_key(records, key_length):
    return {
        tuple(record[:key_length]): tuple(record[key_length:]) for record in records
    }


def assert_exact_sums_and_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, (*sums, customers, tickets) in exact.items():
        assert estimated[key] == (
            *sums,
            pytest.approx(customers, 0.05, 1),
            pytest.approx(tickets, 0.05, 1),
        )


def test_sketch_cube_approximates_exact_aggregates(spark, data_dir, sql):
    exact_sql = """
        SELECT month_start, company_id, business_unit, channel_class, jq1_value, jq2_value,
            sum(gross), sum(net), count(DISTINCT id), count(DISTINCT ticket)
        FROM lines LEFT JOIN products USING (company_id, product_item_id) GROUP BY ALL"""
    cube = sales_sketch_cube(spark, data_dir).collect()
    assert_exact_sums_and_close_counts(
        index_by_key(cube, 6),
        index_by_key(sql.sql(with_shared_terms(exact_sql)).fetchall(), 6),
    )


def test_period_rollups_do_not_double_count(spark, data_dir, sql):
    exact_sql = """
        SELECT period, company_id, sum(net), count(DISTINCT id), count(DISTINCT ticket)
        FROM year_lines JOIN (VALUES ('1M', 1), ('3M', 3), ('12M', 12), ('YTD', 2)) AS periods(period, months)
            ON date_diff('month', month_start, DATE '2026-02-01') < months
        GROUP BY period, ROLLUP (company_id)"""
    counts = sketch_period_counts(spark, data_dir).collect()
    assert all(
        row.avg_ticket == pytest.approx(float(row.amount) / row.tickets_est)
        for row in counts
    )
    estimated = index_by_key((row[:-1] for row in counts), 2)
    assert_exact_sums_and_close_counts(
        estimated, index_by_key(sql.sql(with_shared_terms(exact_sql)).fetchall(), 2)
    )


def test_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir, sql):
    exact_sql = """
        SELECT replace(name, 'read_', 'product_item_'), company_id, list(value ORDER BY value)
        FROM lines UNPIVOT (value FOR name IN (read_quantity, read_gross_amount, read_dsct_amount, read_amount))
        GROUP BY ALL"""
    groups = index_by_key(sql.sql(with_shared_terms(exact_sql)).fetchall(), 2)
    profile = index_by_key(profile_numeric(spark, data_dir).collect(), 2)
    assert profile.keys() == groups.keys()
    for key, (count, mean, min_value, max_value, *quartiles) in profile.items():
        (values,) = groups[key]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert mean == pytest.approx(float(sum(values)) / count)
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quartile
            ]
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_sampled_days_are_complete_and_deterministic_per_seed(spark, data_dir, sql):
    exact_sql = """
        SELECT transaction_date, count(*) OVER (PARTITION BY month_start), count(*), count(DISTINCT id)
        FROM lines WHERE month_start >= DATE '2025-04-01' GROUP BY month_start, transaction_date"""
    daily_stats = index_by_key(sql.sql(with_shared_terms(exact_sql)).fetchall(), 1)
    sample = rows(profile_sample_days(spark, data_dir))

    days_per_month = sorted(
        {(day.replace(day=1), stats[0]) for (day,), stats in daily_stats.items()}
    )
    expected_draws = [
        (month, i + 1)
        for month, num_days in days_per_month
        for i in range(min(3, num_days))
    ]
    assert [row[:2] for row in sample] == expected_draws
    assert all(
        daily_stats[(day,)] == (num_days, *counts)
        for _, _, num_days, day, *counts in sample
    )
    assert [row[3] for row in sample] == sorted({row[3] for row in sample})
    assert (
        rows(profile_sample_days(spark, data_dir))
        == sample
        != rows(profile_sample_days(spark, data_dir, 1))
    )


def test_overlaps_are_computed_from_stored_cube_for_every_pair_and_window(
    spark, data_dir, sql, warehouse
):
    buyers, lines = defaultdict(set), sql.sql(
        with_shared_terms("SELECT company_id, month_start, id FROM lines")
    )
    for company, month, customer in lines.fetchall():
        buyers[company, month].add(customer)
    companies = {company for company, _ in buyers}
    exact = {}

    @cache
    def get_customers(company, end_month, num_months):
        return set().union(
            *(
                buyers[company, month]
                for month in Period.trailing(end_month, num_months).months()
            )
        )

    for month, num_months, company_a, company_b in product(
        MONTHS, (1, 3, 12), companies, companies
    ):
        for comparison, end_month in {
            "SAME": month,
            "PRIOR": shift_month(month, -num_months),
        }.items():
            if comparison == "PRIOR" or company_a < company_b:
                a = get_customers(company_a, month, num_months)
                b = get_customers(company_b, end_month, num_months)
                exact[month, num_months, comparison, company_a, company_b] = (
                    len(a & b),
                    len(a - b),
                    len(b - a),
                )
    customer_overlap_estimates(spark, data_dir, warehouse.database)
    assert (
        index_by_key(
            customer_overlap_estimates(
                spark, "no raw tables", warehouse.database
            ).collect(),
            5,
        )
        == exact
    )


def test_quartiles_and_drift_are_computed_from_stored_summaries(
    spark, sample_tables, warehouse
):
    input_dir = str(sample_tables / "sf0.1")
    monthly_sql = """
        SELECT month_start, company_id, replace(name, 'read_', 'product_item_'), list((value * 100)::BIGINT)
        FROM lines UNPIVOT (value FOR name IN (read_quantity, read_gross_amount, read_dsct_amount, read_amount))
        GROUP BY ALL"""
    windows = defaultdict(list)
    for month, *series_key, cents in (
        connect_duckdb(input_dir).sql(with_shared_terms(monthly_sql)).fetchall()
    ):
        for num_months in (1, 3, 12):
            for offset in range(num_months):
                windows[shift_month(month, offset), num_months, *series_key] += cents

    period_quantile_drift(spark, input_dir, warehouse.database)
    profiles = index_by_key(
        period_quantile_drift(spark, "no raw tables", warehouse.database).collect(), 4
    )
    assert profiles.keys() == {key for key in windows if key[0] in MONTHS}
    for (month, *group_key), (
        count,
        prior_count,
        min_value,
        max_value,
        *quartiles,
        drift,
    ) in profiles.items():
        values, prior = np.sort(windows[month, *group_key]), np.sort(
            windows[shift_month(month, -12), *group_key]
        )
        assert (count, prior_count, min_value * 100, max_value * 100) == (
            len(values),
            len(prior),
            *values[[0, -1]].tolist(),
        )
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            low_rank, high_rank = (
                np.searchsorted(values, int(quartile * 100), side)
                for side in ("left", "right")
            )
            assert (
                low_rank < high_rank
                and low_rank - 0.004 * count
                <= fraction * count
                <= high_rank + 0.004 * count + 1
            )
        assert drift == (
            pytest.approx(ks_statistic(values, prior), abs=0.01) if len(prior) else None
        )


def ks_statistic(sample_a, sample_b):
    points = np.union1d(sample_a, sample_b)
    cdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()
