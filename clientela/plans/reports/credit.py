"""Credit market reports based on lender-reported balances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import OWN_BANK, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.labels import clean_label
from clientela.functions.numbers import holds, safe_divide, total
from clientela.operators.joins import skew_join
from clientela.plans.inputs import CREDIT, Inputs


def lender_region_balances(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Report customer counts and average balance by month, lender, credit type and home region.

    Customers with credit at the group's own bank in the same month are grouped separately. Regions are as of ``month``.
    """
    inputs = Inputs(spark, data_dir)
    group_keys = ["report_date", "provider", "product_type"]
    loans = inputs.contracts(kind=CREDIT)
    own_bank_debtors = (
        loans.filter(F.col("provider") == OWN_BANK)
        .select("id", "report_date", F.lit(True).alias("own"))
        .distinct()
    )
    debtors = loans.groupBy(*group_keys, "id").agg(total("balance").alias("balance"))
    debtors = skew_join(
        skew_join(debtors, own_bank_debtors, ["id", "report_date"]),
        inputs.people(month, "region"),
        ["id"],
    )
    metrics = alias_columns(
        customers=F.count("*"),
        balance=total("balance"),
        avg_balance=safe_divide(total("balance"), F.count("*")),
    )
    return debtors.groupBy(
        *group_keys,
        *alias_columns(region=clean_label("region"), has_own_credit=holds("own"))
    ).agg(*metrics)
