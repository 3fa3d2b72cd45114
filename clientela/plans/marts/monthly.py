"""Monthly pipeline that loads four attribute tables from raw data and joins them into the customer mart.

All five tables are bucketed identically by customer. Each task builds one mart bucket from the matching bucket
of each source, so there is no shuffle between reading the attributes and writing the mart.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import (
    COMPANY_GROUPS,
    DEPARTMENT_STORE_COMPANY_CODE,
    REPORT_MONTH,
    RETAIL_GROUPS,
    UNDEFINED,
)
from clientela.functions.dates import Period, require_month_start, shift_month
from clientela.functions.numbers import coalesce_zero
from clientela.operators.contracts import balance_matrix
from clientela.operators.joins import current_and_prior, join_snapshots
from clientela.operators.segments import with_value_tier
from clientela.plans.attributes.corporate import (
    corporate_table,
    load_corporate_attributes,
)
from clientela.plans.attributes.finance import CREDIT_TYPES, LENDERS
from clientela.plans.attributes.history import (
    load_retail_history,
    retail_history_table,
    overwrite_months,
)
from clientela.plans.inputs import CREDIT, Inputs
from clientela.plans.marts.activity import HISTORY_MONTHS
from clientela.plans.marts.customer import credit_months
from clientela.session import run_concurrently
from clientela.sources.warehouse import Table, Warehouse


def demographic_table(warehouse: Warehouse) -> Table:
    """Return the table of self-reported demographics, with one row per month and person."""
    return warehouse.customer_table("demographic_attributes")


def credit_table(warehouse: Warehouse) -> Table:
    """Return the table of debt by lender, credit type and status, with one row per report month and debtor."""
    return warehouse.customer_table("credit_attributes")


def monthly_mart_table(warehouse: Warehouse) -> Table:
    """Return the mart table, with one row per valid customer for the month of the most recent run."""
    return warehouse.customer_table("monthly_customer_mart", partition_by=())


def _load_demographics(
    inputs: Inputs, warehouse: Warehouse, months: Sequence[date]
) -> None:
    people = (
        inputs.table("person_snapshots")
        .filter(F.col("process_date").isin(*months))
        .distinct()
    )
    overwrite_months(demographic_table(warehouse), people, months, "person_snapshots")


def _load_credit(inputs: Inputs, warehouse: Warehouse, months: Sequence[date]) -> None:
    loans = inputs.contracts(*months, kind=CREDIT).withColumnRenamed(
        "report_date", "process_date"
    )
    debts = balance_matrix(loans, ["process_date", "id"], LENDERS, CREDIT_TYPES)
    overwrite_months(credit_table(warehouse), debts, months, "contract_reports")


def _history_period(month: date) -> Period:
    return Period(shift_month(month, 1 - HISTORY_MONTHS), month)


def load_mart_sources(inputs: Inputs, warehouse: Warehouse, month: date) -> None:
    """Overwrite the partitions of the four attribute tables that the mart for ``month`` reads."""
    run_concurrently(
        inputs.spark,
        partial(load_retail_history, inputs, warehouse, _history_period(month)),
        partial(
            load_corporate_attributes,
            inputs,
            warehouse,
            Period(shift_month(month, -1), month),
        ),
        partial(_load_credit, inputs, warehouse, credit_months(month)),
        partial(_load_demographics, inputs, warehouse, [month]),
    )


def assemble_monthly_mart(warehouse: Warehouse, month: date) -> DataFrame:
    """Build the mart for ``month`` using only the stored attribute tables.

    Retail and corporate metrics cover ``month``, with ``_prior`` columns for the previous month. Debt comes from the
    latest credit report and the one a year earlier. For customers missing from a source, amounts are 0 and other
    columns are null. ``active_months`` lists which of the last 13 months had positive trailing 12-month
    department-store spend. Tier thresholds are computed over all buyers, including invalid customers.
    """
    prior_month = shift_month(month, -1)
    group = F.col("company_group")
    spend = F.col("amount_12m")
    annual_spend = {
        f"{name}_amount_12m": F.when(group == name, spend) for name in RETAIL_GROUPS
    }
    store_spend_column = f"{COMPANY_GROUPS[DEPARTMENT_STORE_COMPANY_CODE]}_amount_12m"
    retail = (
        retail_history_table(warehouse)
        .read()
        .filter(_history_period(month).contains("process_date"))
    )
    # Each customer has at most one row per month here, so the collected list is bounded by the history length.
    active_by_customer = retail.filter(annual_spend[store_spend_column] > 0).groupBy(
        "id"
    )
    corporate_columns = {
        name: F.col(name) for name in ("member_any", "has_email", "margin_trend")
    }
    sources = [
        with_value_tier(
            current_and_prior(retail, month, prior_month, **annual_spend),
            store_spend_column,
        ),
        active_by_customer.agg(
            F.sort_array(F.collect_list("process_date")).alias("active_months")
        ),
        current_and_prior(
            corporate_table(warehouse).read(), month, prior_month, **corporate_columns
        ),
        current_and_prior(
            credit_table(warehouse).read(),
            *credit_months(month),
            debt=F.col("total_debt"),
        ),
    ]

    def coalesce_amounts(*names: str) -> list[Column]:
        return [
            coalesce_zero(name + suffix).alias(name + suffix)
            for name in names
            for suffix in ("", "_prior")
        ]

    customers = (
        demographic_table(warehouse)
        .read([(month,)])
        .filter("is_valid")
        .select("id", "region")
    )
    return join_snapshots(customers.fillna(UNDEFINED, "region"), sources).select(
        "id",
        "region",
        *coalesce_amounts(*annual_spend),
        F.coalesce("active_months", F.array()).alias("active_months"),
        "tier",
        "member_any",
        "member_any_prior",
        "has_email",
        "margin_trend",
        *coalesce_amounts("debt"),
    )


def monthly_mart_run(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    reload: bool = True,
) -> DataFrame:
    """Load the demographic, retail, corporate and credit attribute tables, then build the customer mart from them.

    The mart is fully overwritten, and only after all four tables have loaded. A month with no valid customers leaves
    it unchanged. If ``reload`` is false, the mart is built from the existing attribute tables without reading raw data.
    """
    warehouse = Warehouse.open(spark, database)
    mart = monthly_mart_table(warehouse)
    if reload:
        load_mart_sources(
            Inputs(spark, data_dir), warehouse, require_month_start(month)
        )
    mart.replace(
        assemble_monthly_mart(warehouse, month).withColumn(
            "process_date", F.lit(month)
        ),
        may_empty=False,
    )
    return mart.read().drop("process_date")
