"""Monthly history of each customer's retail attributes, and the sales report built from it."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import DIGITAL, FIRST_MONTH, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.numbers import safe_divide, total
from clientela.operators.rows import AUDIT_COLUMNS, with_audit_columns
from clientela.operators.windows import monthly_history
from clientela.plans.attributes.shopping import LINE_SPEND
from clientela.plans.inputs import Inputs
from clientela.sources.task_sizes import small_tasks
from clientela.sources.warehouse import Table, Warehouse


def overwrite_months(
    table: Table, attributes: DataFrame, months: Iterable[date], source: str
) -> None:
    """Add audit columns and overwrite the given months of an attribute table. Other partitions are unchanged."""
    table.replace_partitions(
        with_audit_columns(attributes, source), [(month,) for month in months]
    )


def read_attributes(table: Table) -> DataFrame:
    """Read a monthly attribute table, with ``process_date`` first and the audit columns dropped."""
    df = table.read()
    return df.select("process_date", *df.drop("process_date", *AUDIT_COLUMNS).columns)


def retail_history_table(warehouse: Warehouse) -> Table:
    """Return the retail history table, which has one row per month, customer and business."""
    return warehouse.customer_table("retail_history")


def load_retail_history(inputs: Inputs, warehouse: Warehouse, months: Period) -> None:
    """Overwrite the given months of the retail history in a single pass over the ticket lines."""
    is_digital = F.col("channel_class") == DIGITAL
    keys = ["id", "company_group"]
    lines = inputs.retail_lines(
        Period(Period.trailing(months.start).start, Period.trailing(months.end).end)
    )
    history = monthly_history(
        lines, keys, LINE_SPEND, months, store=~is_digital, digital=is_digital
    )
    table = retail_history_table(warehouse)
    with small_tasks(lines):
        overwrite_months(table, history, months.months(), "ticket_lines")


def attribute_history_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_month: date = FIRST_MONTH,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Load the monthly history of spend, tickets and recency per customer and business, over five trailing windows.

    Only the months from ``first_month`` through ``month`` are overwritten, so months can be loaded individually or in
    batches, in any order. A customer has a row for every month up to a year after a purchase.
    """
    warehouse = Warehouse.open(spark, database)
    load_retail_history(Inputs(spark, data_dir), warehouse, Period(first_month, month))
    return read_attributes(retail_history_table(warehouse))


def history_sales_report(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Report each business's monthly sales, tickets and active customers from the stored attribute history.

    Ticket lines are only read if the history table does not exist yet and has to be loaded first. Only the one-month
    columns are additive, since longer windows overlap.
    """
    warehouse = Warehouse.open(spark, database)
    if not retail_history_table(warehouse).exists():
        attribute_history_load(spark, data_dir, warehouse.database)
    buyers = (
        retail_history_table(warehouse)
        .read()
        .filter(F.col("recency_days") < F.day(F.last_day("process_date")))
    )
    aggregates = alias_columns(
        amount=total("amount_1m"),
        store_amount=total("store_amount_1m"),
        digital_amount=total("digital_amount_1m"),
        tickets=F.sum("tickets_1m"),
        active_customers=F.count_if(F.col("tickets_1m") > 0),
        avg_ticket=safe_divide(total("amount_1m"), F.sum("tickets_1m")),
    )
    return buyers.groupBy(
        F.col("process_date").alias("month_start"), "company_group"
    ).agg(*aggregates)
