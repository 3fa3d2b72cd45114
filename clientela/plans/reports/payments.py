"""Reports on customer payments at the group's stores and at external merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import percent, total
from clientela.operators.joins import skew_join
from clientela.operators.ranking import top_k_per_group
from clientela.operators.summaries import share_of_total, tender_combinations
from clientela.operators.text_match import contains_join
from clientela.plans.inputs import TICKET_KEY, Inputs

# The transaction type of a sale at a card terminal.
TERMINAL_SALE_TYPE = "VENTA"


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with more than one payment, along with their combination of tender types."""
    payments = Inputs(spark, data_dir).payments().dropna(subset=TICKET_KEY)
    return tender_combinations(
        payments, TICKET_KEY, "payment_tender_class", "paid"
    ).filter(F.col("payments") > 1)


def issuer_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card issuer's monthly share of terminal payments, after normalizing issuer names."""
    inputs = Inputs(spark, data_dir)
    issuers = inputs.with_bank(inputs.terminal_payments()).groupBy(
        "month_start", "bank", "payment_card_type"
    )
    issuers = issuers.agg(
        *alias_columns(
            payments=F.count("*"),
            customers=F.count_distinct("id"),
            amount=total("paid"),
        )
    )
    return issuers.withColumn(
        "payments_pct", share_of_total("payments", ["month_start"]) * 100
    )


def top_merchants(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """List the top merchants by card sales amount for each month."""
    sales = (
        Inputs(spark, data_dir)
        .terminal_payments()
        .filter(F.col("transaction_type") == TERMINAL_SALE_TYPE)
    )
    aggregations = {
        "business_description": F.min("business_description"),
        "amount": total("paid"),
        "payments": F.count("*"),
        "customers": F.count_distinct("id"),
    }
    merchant_sales = (
        sales.dropna(subset=["commerce_id"])
        .groupBy("month_start", "commerce_id")
        .agg(*alias_columns(**aggregations))
    )
    ranked_merchants = top_k_per_group(
        merchant_sales,
        ["month_start"],
        [F.desc("amount"), "commerce_id"],
        top,
        "merchant_rank",
    )
    return ranked_merchants.select(
        "month_start", "merchant_rank", "commerce_id", *aggregations
    )


def share_of_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the group's own monthly sales with card spend at external merchants that have a known segment."""
    inputs = Inputs(spark, data_dir)
    external_payments = skew_join(
        inputs.terminal_payments(),
        inputs.merchants("segment").dropna(),
        ["commerce_id"],
        "left_semi",
    )
    own_sales = (
        inputs.lines().groupBy("month_start").agg(total("net").alias("own_amount"))
    )
    external_spend = external_payments.groupBy("month_start").agg(
        total("paid").alias("external_amount")
    )
    total_spend = F.col("own_amount") + F.col("external_amount")
    return own_sales.join(external_spend, "month_start").withColumn(
        "own_share_pct", percent("own_amount", total_spend)
    )


def employer_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who paid at businesses whose description contains the name of a listed employer."""
    inputs = Inputs(spark, data_dir)
    employers = (
        inputs.code_list("employer")
        .select(*alias_columns(employer_name="code", business_line="label"))
        .distinct()
    )
    matches = contains_join(
        inputs.terminal_payments(), employers, "business_description", "employer_name"
    )
    grouped_matches = matches.groupBy("id", "employer_name", "business_line")
    return grouped_matches.agg(
        *alias_columns(payments=F.count("*"), last_date=F.max("transaction_date"))
    )
