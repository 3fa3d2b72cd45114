"""Sanity checks and reconciliations for aggregated results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import FIRST_MONTH, IN_STORE, RETAIL_COMPANY_CODES, RUN_DATE
from clientela.functions import alias_columns
from clientela.functions.dates import Period, calendar_months_between, shift_month
from clientela.functions.labels import case_when
from clientela.functions.numbers import coalesce_zero, total
from clientela.operators import validation
from clientela.plans.inputs import PLACE_KEY, TICKET_KEY, Inputs
from clientela.sources.workspace import materialize


def sales_result_validation(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    today: date = RUN_DATE,
) -> DataFrame:
    """Run sanity checks on monthly store sales before publishing, and return the results with an overall status."""
    grouped_lines = Inputs(spark, data_dir).lines().groupBy("month_start", *PLACE_KEY)
    monthly_sales = materialize(
        grouped_lines.agg(
            *alias_columns(amount=total("net"), last_date=F.max("transaction_date"))
        )
    )

    month_count = calendar_months_between(F.lit(today), F.lit(first_month)) + 1
    is_last_closed_month, is_prior_year_month = (
        F.col("month_start") == shift_month(today, -offset) for offset in (1, 13)
    )
    return validation.with_verdict(
        [
            validation.check_row_count(
                monthly_sales,
                expected=F.count_distinct(F.struct(*PLACE_KEY)) * month_count,
            ),
            validation.check_missing_months(
                monthly_sales, "month_start", Period(first_month, today)
            ),
            validation.check_missing_members(
                monthly_sales, "company_id", RETAIL_COMPANY_CODES
            ),
            validation.check_nulls(monthly_sales, "place_id"),
            validation.check_outliers(monthly_sales, "amount"),
            validation.check_period_change(
                monthly_sales,
                ["company_id"],
                "amount",
                is_last_closed_month,
                is_prior_year_month,
            ),
            validation.check_data_age(monthly_sales, "last_date", today),
        ]
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payment totals with line totals per ticket, and flag tickets with no payments or no lines."""
    inputs = Inputs(spark, data_dir)
    line_totals = (
        inputs.lines()
        .dropna(subset=TICKET_KEY)
        .groupBy(*TICKET_KEY)
        .agg(total("net").alias("lines_amount"))
    )
    payment_totals = (
        inputs.payments()
        .dropna(subset=TICKET_KEY)
        .groupBy(*TICKET_KEY)
        .agg(total("paid").alias("paid_amount"))
    )
    unmatched_cases = [
        (F.isnull("paid_amount"), "NO_PAYMENT"),
        (F.isnull("lines_amount"), "NO_LINES"),
    ]
    reconciled = validation.reconcile(
        line_totals.join(payment_totals, list(TICKET_KEY), "full"),
        "lines_amount",
        "paid_amount",
    )
    return reconciled.withColumn("status", case_when(unmatched_cases, F.col("status")))


def regional_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile regional totals with each company's monthly in-store sales. Stores with no region cause a mismatch."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["month_start", "company_id"]
    in_store_lines = inputs.lines().filter(F.col("channel_class") == IN_STORE)
    store_sales = in_store_lines.groupBy("month_start", *PLACE_KEY).agg(
        total("net").alias("amount")
    )
    regional_amount = coalesce_zero(total("amount", F.isnotnull("region")))
    totals = inputs.with_places(store_sales, "region").groupBy(group_keys)
    totals = totals.agg(
        *alias_columns(amount=total("amount"), regional_amount=regional_amount)
    )
    return validation.reconcile(totals, "amount", "regional_amount")
