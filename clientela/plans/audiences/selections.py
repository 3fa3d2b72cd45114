"""Audience selection from stored scores and attributes, using caller-supplied conditions."""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import REPORT_MONTH, RUN_DATE
from clientela.functions.dates import ONE_DAY, month_end
from clientela.functions.labels import case_when
from clientela.plans.attributes.browsing import category_intent_flags, intent_table
from clientela.plans.attributes.history import (
    attribute_history_load,
    retail_history_table,
)
from clientela.plans.audiences.contacts import is_fully_authorized
from clientela.plans.consent.events import GROUP_PURPOSE
from clientela.plans.consent.jobs import consents_in_force
from clientela.plans.inputs import Inputs
from clientela.plans.predictions.propensity import (
    purchase_scores,
    store_purchase_scores,
)
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import materialize

HORIZON_DAYS = 30
NO_AUDIENCE = "NONE"
DEFAULT_AUDIENCES = MappingProxyType(
    {"DOUBLE_SIGNAL": "in_cart AND score > 0.6", "HIGH_SCORE": "score > 0.7"}
)


def contactable_customers(inputs: Inputs, month: date, consent_date: date) -> DataFrame:
    """Return customers with active consent on ``consent_date``, each with their maximum authorized ``hash_email``."""
    consents = consents_in_force(inputs.spark, inputs.folder, consent_date).filter(
        F.col("consent_id") == GROUP_PURPOSE
    )
    emails = (
        inputs.contacts(month)
        .filter(is_fully_authorized())
        .groupBy("id")
        .agg(F.max("hash_email").alias("hash_email"))
    )
    return emails.dropna().join(consents, "id", "left_semi")


def scored_audience(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    consent_date: date = RUN_DATE - ONE_DAY,
    audiences: Mapping[str, str] = DEFAULT_AUDIENCES,
    training_months: int = 6,
) -> DataFrame:
    """Assign contactable customers to email audiences using the month's stored purchase scores and intent flags.

    ``audiences`` maps names to Spark SQL conditions on ``division``, the 30-day ``score``, ``priority``, ``in_cart``
    (added to cart in the month's last week) and the other intent flags; the first match sets the row's audience. Matched
    rows overwrite the month's partition of ``contact_list``, so a rerun removes customers who have withdrawn consent.

    Scores and flags are computed only if missing for the month. Training uses ``training_months`` month ends.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    scores = purchase_scores(warehouse)
    intent = intent_table(warehouse)
    partition = (month_end(month), HORIZON_DAYS)
    if not scores.holds(partition):
        store_purchase_scores(
            inputs, warehouse, month_end(month), [HORIZON_DAYS], training_months
        )
    if not intent.holds((month,)):
        category_intent_flags(spark, data_dir, warehouse.database, month)

    flags = (
        intent.read([(month,)])
        .withColumnRenamed("category", "division")
        .drop("process_date")
    )
    df = scores.read([partition]).join(
        contactable_customers(inputs, month, consent_date), "id"
    )
    df = (
        df.join(flags, ["id", "division"], "left")
        .fillna(0)
        .withColumn("in_cart", F.col("carted_1w") == 1)
    )
    audience = case_when(
        [(F.expr(condition), name) for name, condition in audiences.items()],
        NO_AUDIENCE,
    )
    df = materialize(
        df.select(
            "id",
            "division",
            "hash_email",
            "score",
            "in_cart",
            audience.alias("audience"),
        )
    )

    selected = df.filter(F.col("audience") != NO_AUDIENCE).withColumn(
        "process_date", F.lit(month)
    )
    warehouse.table(
        "contact_list", ["process_date"], cluster_by=["id"]
    ).replace_partitions(selected, [(month,)])
    return df


def attribute_audience(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
    consent_date: date = RUN_DATE - ONE_DAY,
    condition: str = "tickets_12m >= 3 AND recency_days > 60",
) -> DataFrame:
    """Select contactable customers whose stored retail attributes match a condition.

    ``condition`` is a Spark SQL predicate on the month's attribute history (one row per customer and business), which
    is loaded first if missing. The default selects repeat customers who have been inactive for over two months.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    history = retail_history_table(warehouse)
    if not history.holds((month,)):
        attribute_history_load(spark, data_dir, warehouse.database, month, month)
    selected = (
        history.read([(month,)])
        .filter(condition)
        .join(contactable_customers(inputs, month, consent_date), "id")
    )
    return selected.select(
        "id", "company_group", "hash_email", "amount_12m", "recency_days"
    )
