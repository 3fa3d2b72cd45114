"""Pharmacy coupon sales by customer lifecycle stage within each product line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientela.business import PHARMACY_COMPANY_CODES, UNDEFINED
from clientela.functions import alias_columns
from clientela.functions.dates import calendar_months_between
from clientela.functions.labels import case_when, upper_or_undefined
from clientela.functions.numbers import total
from clientela.operators.joins import skew_join
from clientela.plans.inputs import PRODUCT_KEY, Inputs

NEW = "NUEVO"
WON_BACK = "REENGANCHE"
OTHER = "OTRO"

# Inclusive range of full months without buying the product line for a returning customer to count as won back.
LAPSED_MONTHS = (3, 12)


def coupon_lifecycle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly pharmacy coupon sales by product line, coupon type and lifecycle stage (new, won back, other)."""
    inputs = Inputs(spark, data_dir)
    hierarchy_columns = alias_columns(
        division=upper_or_undefined("jq1_value"), product_line=F.upper("jq3_value")
    )
    products = (
        inputs.products("jq1_value", "jq3_value")
        .select(*PRODUCT_KEY, *hierarchy_columns)
        .dropna()
    )
    lines = skew_join(
        inputs.purchases().filter(F.col("company_id").isin(*PHARMACY_COMPANY_CODES)),
        products,
        PRODUCT_KEY,
        "inner",
    )

    group_keys = ["month_start", "division", "product_line"]
    has_coupon = F.isnotnull("campaign_id")
    coupon_columns = alias_columns(
        with_coupon=has_coupon,
        text=F.when(has_coupon, F.upper(F.trim("campaign_desc"))),
    )
    monthly_purchases = lines.groupBy("id", *group_keys, *coupon_columns).agg(
        total("net").alias("amount")
    )
    # After aggregation, each window partition has one row per month and coupon, regardless of purchase volume.
    history_window = Window.partitionBy("id", "product_line").orderBy(
        F.unix_date("month_start")
    )
    previous_purchase_month = F.max("month_start").over(
        history_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    monthly_purchases = monthly_purchases.withColumn(
        "idle", calendar_months_between("month_start", previous_purchase_month) - 1
    ).filter("with_coupon")

    grouped_labels = inputs.code_list("coupon_label").groupBy(
        F.upper(F.trim("code")).alias("text")
    )
    lifecycle_cases = [
        (F.isnull("idle"), NEW),
        (F.col("idle").between(*LAPSED_MONTHS), WON_BACK),
    ]
    segment_columns = alias_columns(
        coupon_kind=F.coalesce("kind", F.lit(UNDEFINED)),
        customer_flag=case_when(lifecycle_cases, OTHER),
    )
    grouped_purchases = skew_join(
        monthly_purchases, grouped_labels.agg(F.min("label").alias("kind")), ["text"]
    ).groupBy(*group_keys, *segment_columns)
    return grouped_purchases.agg(
        *alias_columns(customers=F.count_distinct("id"), amount=total("amount"))
    )
