"""Tests that run the prediction jobs on the sample tables and evaluate them on held-out purchases."""

from datetime import date

import pytest
from clientela.plans import audiences, predictions
from clientela.plans.catalog import with_shared_terms
from clientela.plans.predictions.income import MissingSourceError
from tests.comparison import assert_same_rows, rows, connect_duckdb

PURCHASES_SQL = "(SELECT * FROM lines WHERE transaction_type IN ('VENTA', 'VENTAS'))"
DAYS_AFTER_CUTOFF_SQL = "transaction_date - DATE '2025-11-30'"


@pytest.fixture(scope="module")
def folder(sample_tables):
    """Return the path to a sample dataset large enough for model training."""
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def query(folder):
    connection = connect_duckdb(folder)
    return lambda sql_text: connection.sql(with_shared_terms(sql_text)).fetchall()


def pairwise_auc(labeled_scores):
    concordance = [
        (a > b) + (a == b) / 2
        for a, label_a in labeled_scores
        if label_a
        for b, label_b in labeled_scores
        if not label_b
    ]
    return sum(concordance) / len(concordance)


def test_churn_model_scores_customers_and_is_registered_only_if_accepted(
    spark, folder, query, warehouse
):
    scores = predictions.churn_scores(spark, folder, warehouse.database).collect()
    expected_labels = query(f"""
        SELECT id, NOT bool_or({DAYS_AFTER_CUTOFF_SQL} BETWEEN 1 AND 90) FROM {PURCHASES_SQL} WHERE company_group = 'pha'
        GROUP BY id HAVING bool_or({DAYS_AFTER_CUTOFF_SQL} BETWEEN -89 AND 0)""")
    assert_same_rows([(row.id, row.churned) for row in scores], expected_labels)

    auc = pairwise_auc([(row.score, row.churned) for row in scores])
    assert auc > 0.72
    assert all(0 <= row.score <= 1 and row.auc == pytest.approx(auc) for row in scores)
    assert (
        {row.accepted for row in scores}
        == {auc > 0.78}
        == {warehouse.table("model_registry").exists()}
    )


def test_propensity_ranks_buyers_higher_at_every_horizon(
    spark, folder, query, warehouse
):
    scores = predictions.purchase_propensity(
        spark, folder, warehouse.database
    ).collect()
    assert warehouse.table("purchase_scores").read().count() == len(scores)
    expected_labels = query(f"""
        WITH bought AS (
            SELECT id, upper(jq1_value) AS division, {DAYS_AFTER_CUTOFF_SQL} AS delay
            FROM {PURCHASES_SQL} JOIN products USING (company_id, product_item_id)
            WHERE company_id = '011' AND jq1_value IS NOT NULL
        ), known AS (FROM bought WHERE delay BETWEEN -364 AND 0)
        SELECT id, division, horizon, count(*) FILTER (delay BETWEEN 1 AND horizon) > 0
        FROM (SELECT DISTINCT id FROM known) CROSS JOIN (SELECT DISTINCT division FROM known)
        CROSS JOIN unnest([7, 30, 90]) AS horizons(horizon) LEFT JOIN bought USING (id, division)
        GROUP BY id, division, horizon""")
    assert_same_rows(
        [(row.id, row.division, row.horizon_days, row.bought) for row in scores],
        expected_labels,
    )
    for horizon in (7, 30, 90):
        assert (
            pairwise_auc(
                [
                    (row.score, row.bought)
                    for row in scores
                    if row.horizon_days == horizon
                ]
            )
            > 0.65
        )
    assert sum(row.is_likeliest for row in scores) == len(
        {(row.id, row.horizon_days) for row in scores}
    )


def test_audiences_segment_contactable_customers_by_score_and_cart_activity(
    spark, folder, query
):
    actual = audiences.scored_audience(spark, folder).collect()
    expected = query(f"""
        WITH bought AS (
            SELECT id, upper(jq1_value) AS division, transaction_date - DATE '2026-02-28' AS delay
            FROM {PURCHASES_SQL} JOIN products USING (company_id, product_item_id)
            WHERE company_id = '011' AND jq1_value IS NOT NULL
        ), known AS (FROM bought WHERE delay BETWEEN -364 AND 0
        ), last_words AS (
            FROM consent_events WHERE consent_id = 'CP_2' AND consent_date <= DATE '2026-03-14'
            QUALIFY consent_date = max(consent_date) OVER (PARTITION BY id, company_id)
        ), emails AS (
            SELECT id, max(hash_email) AS email FROM contact_points
            WHERE process_date = '2026-02-01' AND flag_group_authorized AND flag_information_authorized
                AND hash_email IS NOT NULL AND id IN (SELECT id FROM known)
                AND id IN (SELECT id FROM last_words GROUP BY id, company_id HAVING bool_and(is_grant))
            GROUP BY id
        )
        SELECT id, name, email,
            EXISTS (FROM browsing_events AS event WHERE event.id = emails.id AND upper(trim(category)) = name
                AND action = 'add_to_cart' AND company_id IN ('011', '024')
                AND event_time::DATE BETWEEN '2026-02-22' AND '2026-02-28'),
            EXISTS (FROM bought WHERE bought.id = emails.id AND division = name AND delay BETWEEN 1 AND 30)
        FROM emails, (SELECT DISTINCT division AS name FROM known)""")
    assert_same_rows(
        [(*row[:3], row.in_cart) for row in actual], [row[:4] for row in expected]
    )
    labels = {row[:2]: row[4] for row in expected}
    assert pairwise_auc([(row.score, labels[row[:2]]) for row in actual]) > 0.6
    for row in actual:
        fallback_audience = "HIGH_SCORE" if row.score > 0.7 else "NONE"
        assert row.audience == (
            "DOUBLE_SIGNAL" if row.in_cart and row.score > 0.6 else fallback_audience
        )


def test_income_is_published_with_surrogate_keys_only_if_coverage_is_met(
    spark, folder, query, warehouse
):
    unpublished_df = predictions.income_estimation(
        spark, folder, warehouse.database, min_coverage_pct=100.0
    )
    assert (
        not unpublished_df.first().published
        and not warehouse.table("income_estimates").exists()
    )

    estimates_df = predictions.income_estimation(spark, folder, warehouse.database)
    active_customers = query(
        """
        SELECT sandbox_id FROM people WHERE is_valid AND id IN (
            SELECT id FROM year_lines WHERE company_group IS NOT NULL
            UNION SELECT id FROM terminal_payments WHERE transaction_date BETWEEN '2025-03-01' AND '2026-02-28')"""
    )
    stored_df = warehouse.table("income_estimates").read()
    metrics = estimates_df.first()
    assert rows(stored_df, "sandbox_id") == sorted(
        row for row in active_customers if row[0] is not None
    )
    assert "id" not in stored_df.columns + estimates_df.columns
    assert metrics.coverage_pct == pytest.approx(
        100 * stored_df.count() / len(active_customers)
    )
    assert metrics.accuracy > max(0.3, metrics.baseline_accuracy)


@pytest.mark.parametrize("income_follows_spend", [True, False])
def test_income_is_published_only_if_model_beats_baseline(
    spark, tables, income_follows_spend
):
    february = date(2026, 2, 1)
    spend_by_id = {str(i): 1.01**i for i in range(500)}
    sale = {"company_id": "010", "transaction_date": february}
    income_by_id = {
        id_: 900 * spend if income_follows_spend else 900.0
        for id_, spend in spend_by_id.items()
    }
    input_dir = tables(
        person_snapshots=[
            {"id": id_, "process_date": february, "is_valid": True, "sandbox_id": id_}
            for id_ in spend_by_id
        ],
        ticket_lines=[
            {**sale, "id": id_, "product_item_gross_amount": f"{spend_by_id[id_]:.2f}"}
            for id_ in spend_by_id
        ],
        terminal_snapshots=[
            {"id": "0", "snapshot_date": february, "transaction_date": february}
        ],
        contract_reports=[
            {"id": "0", "report_date": date(2026, 1, 1), "contract_kind": kind}
            for kind in ("credit", "insurance")
        ],
        income_declarations=[
            {"id": id_, "declared_date": february, "monthly_income": amount}
            for id_, income in income_by_id.items()
            for amount in (income, 12 * income, 0.0, 9_999_999_999.0)
        ],
    )
    metrics = predictions.income_estimation(spark, input_dir).first()
    assert (
        metrics.published
        == (metrics.accuracy > metrics.baseline_accuracy + 0.4)
        == income_follows_spend
    )


def test_income_estimation_fails_on_missing_sources(spark, folder, warehouse):
    with pytest.raises(MissingSourceError, match="demographics, credit, insurance"):
        predictions.income_estimation(
            spark, folder, warehouse.database, month=date(2025, 6, 1)
        )
    assert rows(
        warehouse.table("income_source_checks").read().filter("status = 'PASSED'"),
        "source",
    ) == [
        ("cards",),
        ("retail",),
    ]
