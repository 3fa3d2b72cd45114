"""Sales totals and period-over-period comparisons as of the last closed month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import MONEY_TYPE, coalesce_zero
from clientela.operators.periods import (
    latest_month_change,
    standard_period_totals,
    year_on_year,
)
from clientela.operators.ranking import top_k_per_group
from clientela.plans.inputs import PLACE_KEY, Inputs


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year sales changes for the last closed month, and rank the business units."""
    lines = Inputs(spark, data_dir).lines()
    unit_sales = latest_month_change(
        lines, ["company_id", "business_unit"], "transaction_date", "net"
    )
    rank = F.rank().over(
        Window.partitionBy("company_id").orderBy(F.desc_nulls_last("amount"))
    )
    return unit_sales.withColumn("sales_rank", F.when(F.isnotnull("amount"), rank))


def store_top_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List each company's stores with the largest absolute sales change in the last closed month.

    Months with no sales are treated as 0 so that newly opened or closed stores are included.
    """
    store_sales = latest_month_change(
        Inputs(spark, data_dir).lines(), PLACE_KEY, "transaction_date", "net"
    )
    current_amount = coalesce_zero("amount")
    previous_amount = coalesce_zero("amount_prev_month")
    metrics = alias_columns(
        amount=current_amount,
        amount_prev_month=previous_amount,
        change=(current_amount - previous_amount).cast(MONEY_TYPE),
    )
    store_changes = store_sales.select(*PLACE_KEY, "anchor_month", *metrics).filter(
        F.isnotnull("place_id") & (F.col("change") != 0)
    )
    return top_k_per_group(
        store_changes,
        ["company_id"],
        [F.abs("change").desc(), "place_id"],
        top,
        "mover_rank",
    )


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's in-store and digital sales for the standard reporting periods."""
    lines = Inputs(spark, data_dir).lines()
    return standard_period_totals(
        lines, ["company_id", "channel_class"], "transaction_date", "net"
    )


def adaptive_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare card spend by merchant segment year on year, over as many months as the available history allows."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.with_merchants(inputs.terminal_payments(), "segment")
    return year_on_year(payments, ["segment"], "transaction_date", "paid")
