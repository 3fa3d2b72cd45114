from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from clientela.operators.joins import join_snapshots
from clientela.operators.periods import standard_period_totals, year_on_year
from clientela.operators.rows import with_suffix
from clientela.operators.segments import (
    REGULAR,
    TOP,
    VIP,
    with_score_priority,
    trend_direction,
    with_value_tier,
)
from clientela.operators.summaries import collapse_tail, subtotals, tender_combinations
from clientela.operators.windows import (
    SpendColumns,
    TrailingWindows,
    rolling_features,
    unpack_features,
    window_spend_metrics,
)
from tests.comparison import get_physical_plan, rows

SPEND = SpendColumns("day", "ticket", "amount")
WINDOWS = TrailingWindows(date(2026, 2, 1), (1, 3))


@pytest.fixture
def purchases(frame):
    purchase_rows = [
        ("a", date(2026, 1, 31), "t1", 100, "food"),
        ("a", date(2026, 2, 1), "t2", 10, "food"),
        ("a", date(2026, 2, 1), "t2", 5, "toys"),
        ("a", date(2026, 2, 28), "t3", 30, "food"),
        ("a", date(2026, 2, 28), None, 3, None),
        ("a", date(2026, 3, 1), "t4", 1000, "food"),
        ("b", date(2025, 12, 1), "t5", -6, "toys"),
        ("c", date(2025, 11, 30), "t6", 1, "food"),
    ]
    return frame(
        purchase_rows, "id string, day date, ticket string, amount int, kind string"
    )


def test_windows_cover_full_calendar_months(purchases):
    metrics = [
        "amount",
        "tickets",
        "active_days",
        "min_ticket",
        "max_ticket",
        "recency",
    ]
    assert rows(window_spend_metrics(purchases, ["id"], SPEND, WINDOWS, metrics)) == [
        ("a", 1, 48, 2, 2, 15, 30, 0),
        ("a", 3, 148, 3, 3, 15, 100, 0),
        ("b", 3, -6, 1, 1, -6, -6, 89),
    ]


def test_ticket_spanning_window_boundary_counts_once_with_in_window_lines_only(frame):
    daily_rows = [
        ("a", date(2026, 2, 28) - timedelta(days_ago), "t", 1)
        for days_ago in range(400)
    ]
    purchases = frame(daily_rows * 2, "id string, day date, ticket string, amount int")
    metrics_df = window_spend_metrics(
        purchases, ["id"], SPEND, TrailingWindows(date(2026, 2, 1))
    )
    assert rows(metrics_df, "active_days", "tickets", "max_ticket") == [
        (days, 1, 2 * days) for days in (28, 90, 181, 273, 365)
    ]


def test_features_are_zero_or_null_without_purchases(purchases):
    slices = {"all": ["bought"], "toys": ["amount", "avg_ticket", "recency"]}
    slice_membership = F.array(F.lit("all"), "kind", "kind")
    features_df = rolling_features(
        purchases,
        purchases.select("id").distinct(),
        SPEND,
        WINDOWS,
        slice_membership,
        slices,
    )
    assert features_df.columns == [
        "id",
        *("all_bought_1m", "all_bought_3m", "toys_amount_1m", "toys_amount_3m"),
        *("toys_avg_ticket_1m", "toys_avg_ticket_3m", "toys_recency_3m"),
    ]
    assert rows(features_df) == [
        ("a", 1, 1, 5, 5, 5.0, 5.0, 27),
        ("b", 0, 0, 0, -6, None, -6.0, 89),
        ("c", 0, 0, 0, 0, None, None, None),
    ]


def test_packed_features_are_unpacked_only_after_join_and_sort(purchases, warehouse):
    customers_df = purchases.select("id").distinct()
    slice_membership = F.array(F.lit("all"), "kind")
    slices = {"all": ["bought"], "toys": ["amount", "avg_ticket", "recency"]}
    build_features = partial(
        rolling_features,
        purchases,
        customers_df,
        SPEND,
        WINDOWS,
        slice_membership,
        slices,
    )
    plans = []

    def join_with_prior(features_df):
        return join_snapshots(
            customers_df, [features_df, with_suffix(features_df, "_prior")]
        )

    def unpack_and_capture_plan(df):
        plans.append(get_physical_plan(unpack_features(df)))
        return unpack_features(df)

    packed_df = join_with_prior(build_features(packed_as="spend"))
    expected_df = join_with_prior(build_features())
    assert packed_df.columns == ["id", "spend", "spend_prior"]
    published_df = warehouse.publish("wide", packed_df, ["id"], unpack_and_capture_plan)
    assert published_df.dtypes == expected_df.dtypes and rows(published_df) == rows(
        expected_df
    )
    assert "toys_amount_1m" not in plans[0][plans[0].index("Sort [id") :]


def test_value_tiers_keep_groups_with_null_thresholds(frame):
    amounts_by_month = {1: [0, 100, 200, 600, 900, 20_000], 2: [100, 100], 3: [10_000]}
    amount_rows = [
        (month, Decimal(amount))
        for month, amounts in amounts_by_month.items()
        for amount in amounts
    ]
    tiers_df = with_value_tier(
        frame(amount_rows, "month int, amount decimal(18,2)"), "amount", ["month"]
    )
    assert [row[-1] for row in rows(tiers_df)] == [
        None,
        REGULAR,
        REGULAR,
        TOP,
        VIP,
        VIP,
        TOP,
        TOP,
        REGULAR,
    ]
    assert set(rows(tiers_df, "month", "top_limit", "vip_limit")) == {
        (1, 450, 750),
        (2, 100, None),
        (3, None, None),
    }


def test_trend_is_flat_unless_change_exceeds_tolerance(frame):
    cases = {
        (110, 100): "FLAT",
        (111, 100): "UP",
        (89, 100): "DOWN",
        (1, 0): "UP",
        (-89, -100): "UP",
    }
    trends_df = frame(cases, "now int, before int").select(
        "*", trend_direction("now", "before")
    )
    assert {
        (current, previous): label for current, previous, label in trends_df.collect()
    } == cases


def test_priority_uses_highest_score_and_breaks_ties_by_category_ascending(frame):
    scores = [
        ("a", "y", 0.5),
        ("a", "x", 0.5),
        ("b", "x", 0.1),
        ("b", "y", 0.2),
        ("c", "x", 0.0),
    ]
    prioritized_df = with_score_priority(
        frame(scores, "id string, kind string, score double"), ["id"], "kind"
    )
    assert rows(prioritized_df.filter("is_likeliest"), "id", "kind", "priority") == [
        ("a", "x", "alta"),
        ("b", "y", "media"),
        ("c", "x", "baja"),
    ]


def test_collapse_tail_keeps_label_at_exactly_one_percent(frame):
    counts = [
        ("d", "a", 980),
        ("d", "b", 10),
        ("d", "c", 6),
        ("d", "OTROS", 4),
        ("none", "a", 0),
    ]
    collapsed_df = collapse_tail(
        frame(counts, "chart string, label string, n int"), ["chart"], "label", "n"
    )
    assert rows(collapsed_df) == [
        ("d", "OTROS", 10),
        ("d", "a", 980),
        ("d", "b", 10),
        ("none", "a", 0),
    ]


def test_null_group_is_not_treated_as_subtotal(frame):
    report_df = subtotals(
        frame([(None, 1), ("north", 2)], "region string, n int"),
        ["region"],
        whole=F.sum("n"),
    )
    assert rows(report_df) == [(0, None, 1), (0, "north", 2), (1, "TOTAL", 3)]


def test_tender_combinations_keep_duplicates(frame):
    payments_df = frame(
        [(1, "WALLET", 1), (1, "CASH", 2), (1, "CASH", -1)],
        "ticket int, tender string, n int",
    )
    assert rows(tender_combinations(payments_df, ["ticket"], "tender", "n")) == [
        (1, 3, "CASH + CASH + WALLET", 2, 2)
    ]


def make_monthly_unit_amounts(frame, num_months):
    """Build one row with an amount of 1 per month, starting in January 2024. The last month is still open."""
    monthly_rows = [
        ("k", date(2024 + month // 12, month % 12 + 1, 15), 1)
        for month in range(num_months)
    ]
    return frame(monthly_rows, "k string, day date, n int")


@pytest.mark.parametrize(
    ("months", "expected"), [(13, []), (15, [(2, 2, 2)]), (30, [(12, 12, 12)])]
)
def test_year_on_year_window_grows_with_available_history(frame, months, expected):
    yoy_df = year_on_year(make_monthly_unit_amounts(frame, months), ["k"], "day", "n")
    assert rows(yoy_df, "window_months", "amount", "amount_prev_year") == expected


def test_standard_periods_end_at_last_closed_month(frame):
    totals_df = standard_period_totals(
        make_monthly_unit_amounts(frame, 18), ["k"], "day", "n"
    )
    assert rows(totals_df) == [("k", date(2025, 5, 1), 1, 3, 12, 2, 5, 3, 5, 0.0)]
