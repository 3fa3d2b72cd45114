"""Test anomaly detection on synthetic sales with weekly seasonality and injected anomalies."""

from datetime import date

import numpy as np
import pytest

from clientela.functions.dates import Period
from clientela.plans.quality import daily_sales_anomalies, sales_history_audit

# Forty full weeks, starting on a Monday.
PERIOD = Period(date(2024, 1, 1), date(2024, 10, 6))
DAYS = PERIOD.days()


def run_anomaly_check(job, spark, tables, amounts):
    lines = [
        {
            "company_id": "010",
            "transaction_date": day,
            "product_item_amount": str(amount),
        }
        for day, amount in zip(DAYS, amounts.tolist(), strict=True)
        if amount
    ]
    result_df = job(spark, tables(ticket_lines=lines), PERIOD.start, PERIOD.end)
    return result_df.filter("measure = 'amount'").orderBy("sales_date").collect()


def get_flagged_days(days):
    return {
        i: day.status
        for i, day in enumerate(days)
        if day.status not in ("OK", "NO_HISTORY")
    }


@pytest.fixture
def sales():
    """Return daily sales with a 3x Saturday peak, two outages, one weekday spike and one Saturday dip."""
    amounts = np.tile([1000] * 5 + [3000, 1000], 40) + np.random.default_rng(
        0
    ).integers(-50, 50, len(DAYS))
    amounts[[10, 150, 180, 200]] = 0, 3000, 1000, 0
    return amounts


def test_flags_injected_anomalies_but_not_weekly_peaks(spark, tables, sales):
    days = run_anomaly_check(daily_sales_anomalies, spark, tables, sales)
    assert get_flagged_days(days) == {150: "HIGH", 180: "LOW", 200: "OUTAGE"}
    assert [day.status == "NO_HISTORY" for day in days] == [
        i < 112 for i in range(len(DAYS))
    ]


def test_expected_range_bounds_are_inclusive(spark, tables):
    amounts = np.full(len(DAYS), 10)
    amounts[-1] = 11
    assert get_flagged_days(
        run_anomaly_check(daily_sales_anomalies, spark, tables, amounts)
    ) == {len(DAYS) - 1: "HIGH"}


def test_audit_matches_median_polish_and_adapts_to_peak_season(spark, tables, sales):
    sales[224:252] += 2000
    days = run_anomaly_check(sales_history_audit, spark, tables, sales)
    assert get_flagged_days(days) == {
        10: "OUTAGE",
        150: "HIGH",
        180: "LOW",
        200: "OUTAGE",
    }

    residuals = sales.reshape(-1, 7).astype(float)
    for axis in (0, 1) * 3:
        residuals -= np.median(residuals, axis, keepdims=True)
    assert [float(day.expected) for day in days] == pytest.approx(
        sales - residuals.ravel(), abs=1e-4
    )
    assert float(days[0].spread) == pytest.approx(
        np.median(abs(residuals[residuals != 0])), abs=1e-4
    )


def test_sparse_sales_are_not_flagged_as_spikes(spark, tables, sales):
    sparse_sales = sales * (np.arange(len(DAYS)) % 9 == 1)
    assert (
        get_flagged_days(
            run_anomaly_check(sales_history_audit, spark, tables, sparse_sales)
        )
        == {}
    )
