"""Contact authorization, selection and coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.labels import map_values
from clientela.functions.numbers import percent
from clientela.operators.rows import keep_latest
from clientela.plans.inputs import Inputs
from clientela.sources.tables import read_table

# Priority of each company as a source of email addresses (higher is more trusted). Other companies default to 0.
SOURCE_PRIORITY = {"010": 2, "025": 1}


def is_fully_authorized() -> Column:
    """Return whether the person has authorized both the use of this contact record and messages from the group."""
    return F.col("flag_information_authorized") & F.col("flag_group_authorized")


def best_contact(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Select one authorized email contact per person, by source priority and then by latest update."""
    candidates = (
        Inputs(spark, data_dir).contacts(month).filter(F.col("flag_group_authorized"))
    )
    contact_cols = (
        "company_id",
        "hash_email",
        "cell_phone",
        "full_name",
        "contact_email_update_date",
    )
    priority = map_values("company_id", SOURCE_PRIORITY, 0).alias("trust")
    order_by = [
        "trust",
        "contact_email_update_date",
        "hash_email",
        "cell_phone",
        "company_id",
        "full_name",
    ]
    email_contacts = candidates.dropna(subset=["hash_email"]).select(
        "id", *contact_cols, priority
    )
    return keep_latest(email_contacts, ["id"], order_by).drop("trust")


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who have an email or phone and have authorized its use, per company and overall."""
    has_email = F.isnotnull("hash_email")
    has_phone = F.isnotnull("cell_phone")
    flags = {
        "with_email": has_email,
        "with_phone": has_phone,
        "authorized": F.col("flag_group_authorized"),
        "reachable": is_fully_authorized() & (has_email | has_phone),
    }
    contacts = read_table(spark, data_dir, "contact_points").dropna(subset=["id"])
    company_keys = ["process_date", "id", "company_id"]
    overall_keys = ["process_date", "id"]
    people = contacts.select(*company_keys, *alias_columns(**flags)).groupingSets(
        [company_keys, overall_keys], *company_keys
    )
    people = people.agg(
        (F.grouping("company_id") == 1).alias("is_total"),
        *(F.bool_or(flag).alias(flag) for flag in flags)
    )
    counts = people.groupBy("process_date", "is_total", "company_id").agg(
        F.count("*").alias("customers"),
        *(F.count_if(flag).alias(flag) for flag in flags)
    )
    return counts.withColumns(
        {
            "email_pct": percent("with_email", "customers"),
            "reachable_pct": percent("reachable", "customers"),
        }
    )
