"""Tests for jobs that persist warehouse tables, run against the state left by a previous run."""

from datetime import date

import pytest

from clientela.functions.dates import month_end
from clientela.operators.merges import DuplicateKeyError
from clientela.operators.rows import AUDIT_COLUMNS
from clientela.plans import attributes, marts, reports
from clientela.plans.attributes.history import retail_history_table
from clientela.plans.catalog import JOBS, get_sql_definition, with_shared_terms
from clientela.plans.loads import sales_base_load
from clientela.plans.loads.masters import merge_place_snapshots, place_master_table
from clientela.plans.marts.monthly import assemble_monthly_mart
from clientela.sources.warehouse import EmptyRefreshError
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "attribute_column_backfill",
        "consent_row_flags",
        "digital_attribute_load",
        "freshness_gate_history",
        "place_master_upsert",
        "product_master_history",
        "ticket_rule_scores",
    ],
)
def test_job_is_idempotent(spark, data_dir, sql, warehouse, name):
    JOBS[name](spark, data_dir, warehouse.database)
    assert_matches_sql(
        JOBS[name](spark, data_dir, warehouse.database),
        sql,
        get_sql_definition(JOBS[name]),
    )


def test_incremental_sales_load_rewrites_only_affected_partitions(
    spark, data_dir, sql, warehouse
):
    def list_partition_files():
        return set(
            rows(
                warehouse.table("sales_base").read(),
                "month_start",
                "_metadata.file_name",
            )
        )

    sales_base_load(spark, data_dir, warehouse.database)
    files_before = list_partition_files()
    reloaded_df = sales_base_load(
        spark, data_dir, warehouse.database, since=date(2026, 2, 20)
    )
    assert_matches_sql(reloaded_df, sql, get_sql_definition(sales_base_load))
    assert {month for month, _ in list_partition_files() ^ files_before} == {
        date(2026, 2, 1),
        date(2026, 3, 1),
    }
    expected_rejects = sql.sql(
        with_shared_terms("SELECT count(*) FROM lines WHERE read_amount IS NULL")
    ).fetchall()
    assert [(warehouse.table("sales_base_rejects").read().count(),)] == expected_rejects


def test_snapshot_with_conflicting_duplicate_keys_raises(warehouse, frame):
    snapshot = [
        ("010", "L1", date(2026, 3, 12), name) for name in ("one name", "another")
    ]
    schema = "company_id string, place_id string, process_date date, place_name string"
    with pytest.raises(DuplicateKeyError):
        merge_place_snapshots(place_master_table(warehouse), frame(snapshot, schema))


def test_late_snapshot_does_not_overwrite_newer_record(warehouse, frame):
    master = place_master_table(warehouse)
    schema = "company_id string, place_id string, process_date date, name string"
    for day, name in ((14, "new"), (12, "old"), (14, "corrected"), (13, "between")):
        merge_place_snapshots(
            master, frame([("010", "L1", date(2026, 3, day), name)], schema)
        )
    (place,) = master.read().collect()
    assert (place.name, place.first_date.day, place.last_date.day) == (
        "corrected",
        12,
        14,
    )


def test_repartitioned_input_writes_one_file_per_month(
    spark, data_dir, warehouse, tmp_path
):
    for name in ("ticket_lines", "product_snapshots"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(16).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    sales_base_load(spark, str(tmp_path), warehouse.database)
    stored_df = warehouse.table("sales_base").read()
    assert (
        len(stored_df.inputFiles())
        == stored_df.select("month_start").distinct().count()
    )


def test_reload_clears_partition_with_no_remaining_sales(spark, tables, warehouse):
    def load(*month_types):
        sale = {"company_id": "010", "id": "1", "product_item_amount": "5"}
        lines = [
            {**sale, "transaction_date": date(2026, n, 1), "transaction_type": kind}
            for n, kind in month_types
        ]
        return rows(
            sales_base_load(spark, tables(ticket_lines=lines), warehouse.database),
            "transaction_date",
        )

    load((1, "VENTA"), (2, "VENTA"), (3, "VENTA"))
    assert load((2, "VENTA"), (3, "DEVOLUCION")) == [
        (date(2026, 1, 1),),
        (date(2026, 2, 1),),
    ]
    assert load((2, "DEVOLUCION")) == [(date(2026, 1, 1),)]


def test_cube_refreshes_by_month_and_serves_counts_without_raw_tables(
    spark, data_dir, warehouse
):
    def list_partition_files():
        return set(
            rows(
                warehouse.table("category_sales_cube").read(),
                "month_start",
                "_metadata.file_name",
            )
        )

    reports.sales_sketch_cube(spark, data_dir, warehouse.database)
    files_before = list_partition_files()
    reports.sales_sketch_cube(
        spark, data_dir, warehouse.database, since=date(2026, 3, 9)
    )
    assert {month for month, _ in list_partition_files() ^ files_before} == {
        date(2026, 3, 1)
    }
    actual_df = reports.sketch_period_counts(
        spark, "no raw tables here", warehouse.database
    )
    assert_same_rows(
        actual_df.collect(), reports.sketch_period_counts(spark, data_dir).collect()
    )


def test_history_loaded_in_batches_serves_sales_report_without_raw_tables(
    spark, data_dir, sql, warehouse
):
    for start, end in (
        (date(2025, 7, 1), date(2026, 2, 1)),
        (date(2024, 1, 1), date(2025, 7, 1)),
    ):
        history_df = attributes.attribute_history_load(
            spark, data_dir, warehouse.database, start, end
        )
    assert_matches_sql(
        history_df, sql, get_sql_definition(attributes.attribute_history_load)
    )
    actual_df = attributes.history_sales_report(
        spark, "no raw tables here", warehouse.database
    )
    report_df = reports.monthly_sales_report(spark, data_dir).filter(
        "month_start BETWEEN '2024-01-01' AND '2026-02-01'"
    )
    assert_same_rows(actual_df.collect(), report_df.select(actual_df.columns).collect())


def write_monthly_sales(tables, **amounts):
    """Write one sale for each named month of 2026 and return the data directory."""
    months = {"january": 1, "february": 2, "march": 3}
    sale = {"company_id": "010", "id": "1", "transaction_id": "1"}
    dates = {name: month_end(date(2026, months[name], 1)) for name in amounts}
    return tables(
        ticket_lines=[
            {**sale, "transaction_date": dates[n], "product_item_amount": amounts[n]}
            for n in dates
        ]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("sales_sketch_cube", "category_sales_cube"),
        ("digital_attribute_load", "digital_attributes"),
        ("customer_overlap_estimates", "company_customer_cube"),
        ("period_quantile_drift", "line_value_summaries"),
    ],
)
def test_refresh_preserves_earlier_partitions_and_clears_stale_ones(
    spark, tables, warehouse, name, table
):
    JOBS[name](
        spark,
        write_monthly_sales(tables, january="1", february="2", march="3"),
        warehouse.database,
    )
    files_before = sorted(warehouse.table(table).read().inputFiles())
    JOBS[name](
        spark,
        write_monthly_sales(tables, february="5"),
        warehouse.database,
        since=date(2026, 2, 9),
    )
    january_file, february_file = sorted(warehouse.table(table).read().inputFiles())
    assert (
        january_file == files_before[0]
        and "2026-02-01" in february_file
        and february_file not in files_before
    )


def test_period_counts_refresh_category_cube_on_request(spark, tables, warehouse):
    reports.sales_sketch_cube(
        spark,
        write_monthly_sales(tables, january="1", february="2"),
        warehouse.database,
    )
    counts_df = reports.sketch_period_counts(
        spark,
        write_monthly_sales(tables, february="5"),
        warehouse.database,
        date(2026, 2, 1),
    )
    assert dict(rows(counts_df.filter("company_id IS NULL"), "period", "amount")) == {
        "1M": 5,
        "3M": 6,
        "12M": 6,
        "YTD": 6,
    }


def test_corporate_month_by_month_load_matches_full_load(
    spark, data_dir, sql, warehouse
):
    for month in (date(2026, 2, 1), date(2026, 1, 1)):
        stored_df = attributes.corporate_attribute_load(
            spark, data_dir, warehouse.database, month, month
        )
    assert_matches_sql(
        stored_df, sql, get_sql_definition(attributes.corporate_attribute_load)
    )
    assert all(
        map(all, rows(warehouse.table("corporate_attributes").read(), *AUDIT_COLUMNS))
    )


def test_monthly_mart_builds_from_stored_tables_without_shuffle(
    spark, data_dir, sql, warehouse, set_conf
):
    expected = get_sql_definition(marts.monthly_mart_run)
    earlier_month = date(2024, 6, 1)
    attributes.attribute_history_load(
        spark, data_dir, warehouse.database, earlier_month, earlier_month
    )
    versions_before = retail_history_table(warehouse).versions()
    marts.monthly_mart_run(spark, data_dir, warehouse.database, month=date(2026, 1, 1))
    assert_matches_sql(
        marts.monthly_mart_run(spark, data_dir, warehouse.database), sql, expected
    )
    assert (
        versions_before
        and versions_before.items() < retail_history_table(warehouse).versions().items()
    )

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(assemble_monthly_mart(warehouse, date(2026, 2, 1)))
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
    assert_matches_sql(
        marts.monthly_mart_run(
            spark, "no raw tables", warehouse.database, reload=False
        ),
        sql,
        expected,
    )
    with pytest.raises(EmptyRefreshError):
        marts.monthly_mart_run(
            spark, "no raw tables", warehouse.database, date(2026, 5, 1), reload=False
        )
