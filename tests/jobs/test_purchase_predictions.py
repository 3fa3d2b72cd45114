"""Tests that evaluate expected prices and inferred attributes against held-out data from the sample tables."""

import shutil
from datetime import date

import numpy as np
import pytest
from clientela.plans import predictions
from clientela.plans.catalog import with_shared_terms
from clientela.plans.predictions.purchases import TrainingSplit
from tests.comparison import assert_same_rows, rows, connect_duckdb

PURCHASES_CTE = """
    WITH bought AS (
        SELECT id, upper(jq1_value) AS name, transaction_date - DATE '2025-11-30' AS delay,
            if(read_gross_amount > 0 AND read_quantity > 0, read_gross_amount / read_quantity, NULL) AS price
        FROM lines JOIN products USING (company_id, product_item_id)
        WHERE company_id = '011' AND jq1_value IS NOT NULL AND transaction_type IN ('VENTA', 'VENTAS')
    ), scoped AS (SELECT *, unnest([name, NULL]) AS division FROM bought
    ), known AS (FROM scoped WHERE delay BETWEEN -364 AND 0)"""


@pytest.fixture(scope="module")
def folder(sample_tables):
    return str(sample_tables / "sf0.1")


@pytest.fixture(scope="module")
def query(folder):
    connection = connect_duckdb(folder)
    return lambda sql_text: connection.sql(with_shared_terms(sql_text)).fetchall()


def copy_with_replaced_table(source_dir, target_dir, table_name, select_sql):
    """Copy the data directory, replace one table with the result of ``select_sql`` and return the new path."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    connect_duckdb(source_dir).sql(select_sql).write_parquet(
        f"{target_dir}/{table_name}.parquet"
    )
    return str(target_dir)


def test_prices_beat_mean_baseline_and_probabilities_are_calibrated(
    spark, folder, query, warehouse
):
    predictions_df = predictions.expected_purchase_price(
        spark, folder, warehouse.database
    )
    expected_labels = query(f"""{PURCHASES_CTE}
        SELECT wanted.*, count(delay) > 0, avg(price)
        FROM (
            FROM (SELECT DISTINCT id FROM known), (SELECT DISTINCT division FROM known), unnest([7, 30, 90]) AS h(days)
        ) AS wanted
        LEFT JOIN scoped ON scoped.id = wanted.id AND scoped.division IS NOT DISTINCT FROM wanted.division
            AND delay BETWEEN 1 AND days
        GROUP BY ALL""")
    assert_same_rows(
        rows(
            predictions_df, "id", "division", "horizon_days", "bought", "observed_price"
        ),
        expected_labels,
    )

    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert (
        predictions_pdf.probability.between(0, 1).all()
        and predictions_pdf.expected_price.between(0.01, 1e9).all()
    )
    division_pdf = predictions_pdf.dropna(subset="division")
    mean_prices = dict(
        query(
            f"{PURCHASES_CTE} SELECT name, avg(price) FROM bought WHERE delay <= 0 GROUP BY name"
        )
    )
    estimates = division_pdf.expected_price, division_pdf.division.map(mean_prices)
    mean_abs_errors = [
        (estimate - division_pdf.observed_price).abs().mean() for estimate in estimates
    ]
    assert mean_abs_errors[0] < 0.98 * mean_abs_errors[1]
    for _, group in division_pdf.groupby("horizon_days"):
        bin_residuals = (
            (group.probability - group.bought)
            .groupby(np.floor(group.probability * 10))
            .sum()
        )
        auc = (
            group.probability.rank()[group.bought].mean() - (group.bought.sum() + 1) / 2
        ) / (~group.bought).sum()
        assert bin_residuals.abs().sum() / len(group) < 0.03 and auc > 0.65

    report = (
        warehouse.table("purchase_prediction_errors")
        .read()
        .where("scope = 'DIVISION'")
        .collect()
    )
    assert len(report) == 3 and all(
        row.held_out == [date(2025, 7, 31), date(2025, 8, 31)] for row in report
    )
    assert all(
        row.probability_error < 0.03 and row.price_error < row.mean_price_error
        for row in report
    )


def test_post_cutoff_lines_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    pre_cutoff_sql = "FROM ticket_lines WHERE transaction_date < '2025-12-01'"
    truncated_dir = copy_with_replaced_table(
        data_dir, tmp_path / "t", "ticket_lines", pre_cutoff_sql
    )
    columns = ("id", "division", "horizon_days", "probability", "expected_price")
    full, truncated = (
        rows(predictions.expected_purchase_price(spark, path), *columns)
        for path in (data_dir, truncated_dir)
    )
    assert [row[:3] for row in full] == [row[:3] for row in truncated]
    assert np.array([row[3:] for row in full]) == pytest.approx(
        np.array([row[3:] for row in truncated]), abs=1e-6
    )


def test_short_history_yields_non_empty_training_set():
    assert TrainingSplit().split(range(11)) == ([5, 4, 3, 2, 1, 0], [8, 7, 6], [10, 9])
    assert TrainingSplit().split(range(3)) == ([0], [1], [2])
    assert TrainingSplit().split([0]) == ([0], [0], [])


def test_home_districts_are_inferred_and_flags_are_exact(
    spark, folder, query, warehouse
):
    actual = predictions.predicted_attribute_load(
        spark, folder, warehouse.database
    ).collect()
    expected = query(
        """
        WITH outside AS (
            SELECT id, sum(paid) AS elsewhere FROM terminal_payments
            WHERE transaction_date BETWEEN '2025-03-01' AND '2026-02-28' GROUP BY id
        )
        SELECT id, sum(gross) > coalesce(max(elsewhere), 0),
            2 * count(DISTINCT ticket) FILTER (channel_class = 'DIGITAL') > count(DISTINCT ticket),
            if(count(DISTINCT ticket) >= 5, upper(trim(max(district))), NULL)
        FROM year_lines LEFT JOIN outside USING (id) LEFT JOIN people USING (id) GROUP BY id"""
    )
    assert_same_rows(
        [(row.id, row.group_lover, row.delivery_lover) for row in actual],
        [row[:3] for row in expected],
    )
    assert all(None not in row for row in actual)
    district_by_id = {row[0]: row[3] for row in expected if row[3]}
    assert sum(
        row.district == district_by_id.get(row.id) for row in actual
    ) > 0.7 * len(district_by_id)
    metrics = {
        row.trait: row
        for row in warehouse.table("predicted_attribute_accuracy").read().collect()
    }
    assert (
        len(metrics) == 4
        and metrics["district"].accuracy > 3 * metrics["district"].baseline_accuracy
    )


def test_own_labels_do_not_leak_and_versions_map_one_to_one_to_attributes(
    spark, data_dir, warehouse, tmp_path
):
    def run_load(input_dir, month=date(2026, 2, 1)):
        result_df = predictions.predicted_attribute_load(
            spark, input_dir, warehouse.database, month
        )
        active_df = warehouse.table("predicted_attributes").read().where("flag_active")
        return {
            (row[1], row[0].month): (row[2:-1], row[-1])
            for row in rows(active_df, *result_df.columns, "version")
        }

    run_load(data_dir, date(2026, 1, 1))
    before = run_load(data_dir)
    customer_id = "9999999999"
    modified_sql = f"""
        FROM person_snapshots WHERE id <> '{customer_id}' UNION ALL BY NAME
        SELECT '{customer_id}' AS id, DATE '2026-02-01' AS process_date,
            'F' AS gender, 3 AS age, 'A' AS region, 'B' AS district"""
    after = run_load(
        copy_with_replaced_table(
            data_dir, tmp_path / "t", "person_snapshots", modified_sql
        )
    )
    assert after.keys() == before.keys()
    assert all(
        after[key] == before[key]
        for key in after
        if key[0] == customer_id or key[1] == 1
    )
    states = {*before.values(), *after.values()}
    assert (
        len(states)
        == len({attributes for attributes, _ in states})
        == len({version for _, version in states})
    )
