from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientela.functions.dates import Period
from clientela.operators import validation
from tests.comparison import rows


def status(check_df):
    return check_df.first().status


@pytest.mark.parametrize(
    ("size", "expected"), [(0, "FAIL"), (79, "WARN"), (80, "PASS"), (121, "WARN")]
)
def test_row_count_thresholds(spark, size, expected):
    assert status(validation.check_row_count(spark.range(size), F.lit(100))) == expected


@pytest.mark.parametrize(("nulls", "expected"), [(0, "PASS"), (5, "WARN"), (6, "FAIL")])
def test_null_rate_thresholds(spark, nulls, expected):
    df = spark.range(100).withColumn("value", F.when(F.col("id") >= nulls, 1))
    assert status(validation.check_nulls(df, "value")) == expected


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        (9, "FAIL"),
        (10, "WARN"),
        (50, "WARN"),
        (51, "PASS"),
        (400, "WARN"),
        (1100, "WARN"),
        (1101, "FAIL"),
    ],
)
def test_period_change_thresholds(frame, now, expected):
    amounts_df = frame(
        [("a", True, now), ("a", False, 100), ("new", True, 5)],
        "k string, now boolean, n int",
    )
    assert (
        status(
            validation.check_period_change(
                amounts_df, ["k"], "n", F.col("now"), ~F.col("now")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("newest", "expected"), [(8, "PASS"), (7, "WARN"), (None, "FAIL")]
)
def test_data_freshness_thresholds(frame, newest, expected):
    dates_df = frame([(newest and date(2026, 3, newest),)], "day date")
    assert (
        status(validation.check_data_age(dates_df, "day", date(2026, 3, 15)))
        == expected
    )


def test_verdict_is_most_severe_status(frame):
    df = frame([(date(2026, 1, 1), "a", 1)], "month date, k string, n int")
    checks = [
        validation.check_missing_months(
            df, "month", Period(date(2026, 1, 1), date(2026, 3, 1))
        ),
        validation.check_missing_members(df, "k", ["a", "b"]),
        validation.check_outliers(df, "n"),
    ]
    assert rows(validation.with_verdict(checks)) == [
        ("dimensions", 1, "WARN"),
        ("outliers", 0, "PASS"),
        ("periods", 2, "FAIL"),
        ("verdict", None, "FAIL"),
    ]


def test_reconcile_status_at_tolerance_boundaries(frame):
    cases = [
        ("1000", "1001", "PASS"),
        ("1000", "1001.01", "WARN"),
        ("-1000", "-990", "WARN"),
        ("1000", "989.99", "FAIL"),
        ("0", "0", "PASS"),
        ("0", "0.01", "FAIL"),
    ]
    totals = [
        (key, Decimal(expected), Decimal(actual))
        for key, (expected, actual, _) in enumerate(cases)
    ]
    reconciled_df = validation.reconcile(
        frame(totals, "key int, due decimal(18,2), found decimal(18,2)"), "due", "found"
    )
    assert rows(reconciled_df, "key", "status") == [
        (key, case[2]) for key, case in enumerate(cases)
    ]
