"""Customer audiences and cohorts for marketing campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import BANK_COMPANY_CODES, CARD_TENDER, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.numbers import total
from clientela.operators.joins import skew_join
from clientela.plans.audiences.contacts import is_fully_authorized
from clientela.plans.consent.events import GROUP_PURPOSE, decisions, get_active_grants
from clientela.plans.inputs import PRODUCT_KEY, Inputs

# Buying from both of these product divisions suggests a young family.
MEDICINE, BABY = "MEDICINA", "BEBÉ"


def campaign_audience(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH, idle_months: int = 2
) -> DataFrame:
    """Build a win-back audience: the authorized emails of lapsed buyers with active consent.

    A buyer has lapsed if they bought in the year up to ``month``, but not in its last ``idle_months`` or since.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.lines().filter(
        F.col("transaction_date") >= Period.trailing(month).start
    )
    buyers = lines.groupBy("id").agg(
        F.max("transaction_date").alias("last_purchase_date")
    )
    lapsed_buyers = buyers.filter(
        F.col("last_purchase_date") < Period.trailing(month, idle_months).start
    )

    consents = get_active_grants(
        decisions(inputs.table("consent_feed"), inputs.table("party_identity"))
    )
    group_consents = consents.filter(F.col("consent_id") == GROUP_PURPOSE)
    emails = (
        inputs.contacts(month)
        .filter(is_fully_authorized())
        .select("id", "hash_email")
        .dropna()
        .distinct()
    )
    return skew_join(
        emails, lapsed_buyers.join(group_consents, "id", "left_semi"), ["id"], "inner"
    )


def card_cross_sell_cohort(
    spark: SparkSession, data_dir: str, min_payments: int = 3
) -> DataFrame:
    """Find, for each month, customers who often pay by card but never with one issued by the group's own bank."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments().filter(
        (F.col("payment_tender_class") == CARD_TENDER) & F.isnotnull("id")
    )
    customers = inputs.with_card(payments).groupBy("month_start", "id")
    customers = customers.agg(
        *alias_columns(
            card_payments=F.count("*"), paid=total("paid"), own=F.bool_or("own_bank")
        )
    )
    return customers.filter(
        (F.col("card_payments") >= min_payments) & ~F.col("own")
    ).drop("own")


def both_categories_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who buy both medicine and baby products and have no identity record at the group's bank."""
    inputs = Inputs(spark, data_dir)
    division = F.col("division")
    products = inputs.products("jq1_value").select(
        *PRODUCT_KEY, F.upper("jq1_value").alias("division")
    )
    lines = skew_join(
        inputs.lines(),
        products.filter(division.isin(MEDICINE, BABY)),
        PRODUCT_KEY,
        "inner",
    )
    spend = lines.groupBy("id").agg(
        total("gross", division == MEDICINE).alias("medicine_amount"),
        total("gross", division == BABY).alias("baby_amount"),
        total("gross").alias("total_amount"),
    )
    bank_customers = inputs.table("party_identity").filter(
        F.col("company_id").isin(*BANK_COMPANY_CODES)
    )
    cohort = spend.filter((F.col("medicine_amount") > 0) & (F.col("baby_amount") > 0))
    return cohort.join(bank_customers.select("id").distinct(), "id", "left_anti")
