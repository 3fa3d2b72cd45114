"""Customer segmentation and segment profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import CARD_TENDER, OWN_BANK, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period, month_end
from clientela.functions.labels import clean_label, upper_or_undefined
from clientela.functions.numbers import coalesce_zero, percent, safe_divide, total
from clientela.operators.contracts import CURRENT
from clientela.operators.joins import join_snapshots
from clientela.operators.rows import latest_snapshot
from clientela.operators.segments import (
    member_combinations,
    trend_direction,
    with_quantile_scores,
)
from clientela.plans.inputs import CREDIT, INSURANCE, Inputs, latest_contract_month
from clientela.sources.tables import read_table
from clientela.sources.workspace import materialize

RFM_BANDS = 5

# Order of the businesses within a combination label.
COMBINATION_ORDER = ("pha", "sup", "dep", "hom")

# A person registered with at least this many companies counts as a group-wide customer.
MULTI_COMPANY_THRESHOLD = 3


def rfm_segments(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, using exact population quintiles."""
    customers = (
        Inputs(spark, data_dir)
        .lines(Period.trailing(month))
        .groupBy("id")
        .agg(
            F.datediff(F.lit(month_end(month)), F.max("transaction_date")).alias(
                "recency_days"
            ),
            F.count_distinct("ticket").alias("tickets"),
            total("gross").alias("amount"),
        )
    )
    score_columns = {
        "r_score": "recency_days",
        "f_score": "tickets",
        "m_score": "amount",
    }
    scored = with_quantile_scores(materialize(customers), score_columns, RFM_BANDS)
    rfm_scores = scored.withColumn("r_score", RFM_BANDS + 1 - F.col("r_score"))
    return rfm_scores.withColumn("segment", F.format_string("%d%d%d", *score_columns))


def trend_segments(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Label the quarter-over-quarter trend in spend and visits for each customer and business."""
    keys = ["id", "company_group"]
    is_recent = Period.trailing(month, 3).contains("transaction_date")
    tickets = (
        Inputs(spark, data_dir)
        .retail_lines(Period.trailing(month, 6))
        .groupBy(*keys, "ticket")
    )
    tickets = tickets.agg(
        *alias_columns(now=total("net", is_recent), before=total("net", ~is_recent))
    )
    quarters = tickets.groupBy(keys).agg(
        coalesce_zero(total("now")).alias("amount"),
        coalesce_zero(total("before")).alias("amount_prior"),
        F.count_if(F.isnotnull("ticket") & F.isnotnull("now")).alias("tickets"),
        F.count_if(F.isnotnull("ticket") & F.isnotnull("before")).alias(
            "tickets_prior"
        ),
    )
    return quarters.withColumns(
        {
            f"{name}_trend": trend_direction(name, f"{name}_prior")
            for name in ("amount", "tickets")
        }
    )


def cross_shopping(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Count monthly customers by the combination of businesses they shopped at and their home region as of ``month``."""
    inputs = Inputs(spark, data_dir)
    combinations = member_combinations(
        inputs.retail_lines(), ["month_start", "id"], "company_group", COMBINATION_ORDER
    )
    with_region = combinations.join(inputs.people(month, "region"), "id", "left")
    labels = alias_columns(
        region=upper_or_undefined("region"),
        combination="combination",
        group_count="member_count",
    )
    return with_region.groupBy("month_start", *labels).agg(
        F.count("*").alias("customers")
    )


def multi_company_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies each person is registered with, and flag people who have multiple party ids."""
    identities = latest_snapshot(read_table(spark, data_dir, "party_identity")).dropna(
        subset=["id"]
    )
    companies = F.sort_array(F.collect_set("company_id"))
    party_count = F.count_distinct("party_id")
    company_count = F.array_size(companies).cast("bigint")
    return identities.groupBy("id").agg(
        company_count.alias("company_count"),
        F.when(company_count > 0, F.array_join(companies, ",")).alias("company_list"),
        party_count.alias("party_count"),
        (company_count >= MULTI_COMPANY_THRESHOLD).alias("multi_company"),
        (party_count > 1).alias("conflicting"),
    )


def segment_profile(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Profile each interest and income segment by size, spend, debt, and own-bank credit and insurance penetration."""
    inputs = Inputs(spark, data_dir)
    segment_columns = ("interest_segment", "income_level")
    spend = (
        inputs.lines(Period.trailing(month))
        .groupBy("id")
        .agg(total("net").alias("spend"))
    )
    is_loan, is_policy = (
        F.col("contract_kind") == kind for kind in (CREDIT, INSURANCE)
    )
    contracts = (
        inputs.contracts(latest_contract_month(month))
        .groupBy("id")
        .agg(
            total("balance", is_loan).alias("debt"),
            F.bool_or(is_loan & (F.col("provider") == OWN_BANK)).alias("own_credit"),
            F.bool_or(is_policy & (F.col("status") == CURRENT)).alias("insured"),
        )
    )
    customers = join_snapshots(
        inputs.people(month, *segment_columns), [spend, contracts]
    )
    return customers.groupBy(
        *(clean_label(column).alias(column) for column in segment_columns)
    ).agg(
        F.count("*").alias("customers"),
        F.count("spend").alias("buyers"),
        safe_divide(F.sum("spend"), F.count("spend")).alias("avg_spend"),
        F.count("debt").alias("debtors"),
        safe_divide(F.sum("debt"), F.count("debt")).alias("avg_debt"),
        percent(F.count_if("own_credit"), F.count("*")).alias("own_credit_pct"),
        percent(F.count_if("insured"), F.count("*")).alias("insured_pct"),
    )


def own_card_penetration(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Count each company's year-to-date paying customers, and how many used any card or the group's own card."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments(Period.trailing(month, month.month)).dropna(
        subset=["id", "company_id"]
    )
    is_card = F.col("payment_tender_class") == CARD_TENDER
    customers = inputs.with_card(payments).groupBy("company_id", "id")
    customers = customers.agg(
        *alias_columns(
            card=F.bool_or(is_card), own_card=F.bool_or(is_card & F.col("own_bank"))
        )
    )
    return customers.groupBy("company_id").agg(
        F.count("*").alias("customers"),
        *(F.count_if(flag).alias(f"{flag}_customers") for flag in ("card", "own_card")),
        *(
            percent(F.count_if(flag), F.count("*")).alias(f"{flag}_pct")
            for flag in ("card", "own_card")
        ),
    )
