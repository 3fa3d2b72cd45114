"""Cleaned base tables for retail sales and card-terminal payments."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import in_or_after_month
from clientela.functions.parsing import parse_amount, read_number
from clientela.operators.rows import AUDIT_COLUMNS, with_audit_columns
from clientela.plans.inputs import CATEGORY_LEVELS, Inputs
from clientela.sources.warehouse import Warehouse


def sales_base_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Build the typed sales base table: positive sales only, with standardized channels and product categories.

    The table is partitioned by month of sale. A run overwrites the months it covers: all of them, or those
    from the month of ``since`` onward. Lines with an unparseable net amount go to ``sales_base_rejects``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    base_table = warehouse.table("sales_base", ["month_start"])
    rejects_table = warehouse.table("sales_base_rejects", ["month_start"])

    lines = inputs.lines().filter(in_or_after_month(since, "transaction_date"))
    observation = Observation()
    observed = lines.observe(observation, F.collect_set("month_start").alias("months"))
    sales = inputs.with_products(
        observed.filter(F.col("is_sale") & (F.col("net") > 0)), *CATEGORY_LEVELS
    ).select(
        "company_id",
        "transaction_id",
        "product_item_seq",
        "id",
        "transaction_date",
        "sold_at",
        "channel_class",
        "place_id",
        "product_item_id",
        *CATEGORY_LEVELS,
        read_number("product_item_quantity").alias("quantity"),
        read_number("product_item_gross_amount").alias("gross_amount"),
        F.col("net").alias("net_amount"),
        "month_start",
    )
    rejected = lines.filter(read_number("product_item_amount").isNull())
    rejected = rejected.select(*inputs.table("ticket_lines").columns, "month_start")

    result = base_table.replace_partitions(with_audit_columns(sales, "ticket_lines"))
    # Spark prunes empty stages from the plan along with their observed metrics, so rescan if nothing was written.
    months = (
        {(month,) for month in observation.get["months"]}
        if result.rows
        else base_table.partitions_of(lines)
    )
    base_table.empty_partitions(months - result.partitions)
    rejects_table.replace_partitions(
        with_audit_columns(rejected, "ticket_lines"), months
    )
    return base_table.read().drop("month_start", *AUDIT_COLUMNS)


def terminal_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping terminal snapshots to one row per payment, with merchant, bank and card level."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.with_merchants(inputs.terminal_payments(), "segment", "district")
    return inputs.with_card(inputs.with_bank(payments)).select(
        "transaction_date",
        "transaction_ticket",
        "id",
        "commerce_id",
        "transaction_type",
        *alias_columns(amount=parse_amount("product_item_gross_amount")),
        "segment",
        "district",
        "bank",
        "card_level",
    )
