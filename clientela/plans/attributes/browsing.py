"""Attributes derived from recent browsing activity on the group's websites."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import DIGITAL, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import ONE_DAY, Period, in_or_after_month, month_end
from clientela.functions.numbers import to_flag
from clientela.operators.windows import intent_flags
from clientela.plans.inputs import Inputs
from clientela.sources.tables import read_with_inferred_schema
from clientela.sources.warehouse import Table, Warehouse

ACTIONS = ("view", "click", "signup", "purchase")

# Maps each category flag prefix to its browsing action.
CATEGORY_ACTIONS = {
    "viewed": "product_view",
    "carted": "add_to_cart",
    "saw_cart": "view_cart",
}

# Department stores and home improvement, where customers tend to browse for a while before buying.
INTENT_COMPANIES = ("011", "024")

DEVICES = ("desktop", "tablet", "mobile")

# Lookback windows for the intent flags, in days.
LOOKBACK_DAYS = {"1w": 7, "2w": 14, "3w": 21, "1m": 30, "2m": 60}


def browsing_intent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each user's browsing actions over 1-3 week and 1-2 month lookbacks, as of the latest event date."""
    events = read_with_inferred_schema(spark, data_dir, "events").withColumn(
        "day", F.to_date("ts")
    )
    actions = {action: F.col("event_type") == action for action in ACTIONS}
    last_day = events.agg(F.max("day")).scalar()
    return intent_flags(
        events.dropna(subset=["user_id"]),
        ["user_id"],
        "day",
        last_day,
        actions,
        LOOKBACK_DAYS,
    )


def intent_table(warehouse: Warehouse) -> Table:
    """Return the category intent flags table, partitioned by month."""
    return warehouse.table(
        "category_intent_flags", partition_by=["process_date"], cluster_by=["id"]
    )


def category_intent_flags(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    month: date = REPORT_MONTH,
) -> DataFrame:
    """Write view and cart flags per customer and category, for each lookback window as of month end."""
    last_day = month_end(month)
    events = Inputs(spark, data_dir).browsing(
        Period(last_day - (max(LOOKBACK_DAYS.values()) - 1) * ONE_DAY, last_day)
    )
    events = events.filter(F.col("company_id").isin(*INTENT_COMPANIES)).dropna(
        subset=["category"]
    )
    events = events.withColumn("category", F.upper(F.trim("category")))
    actions = {
        name: F.col("action") == action for name, action in CATEGORY_ACTIONS.items()
    }
    flags = intent_flags(
        events, ["id", "category"], "day", F.lit(last_day), actions, LOOKBACK_DAYS
    )
    table = intent_table(Warehouse.open(spark, database))
    table.replace_partitions(flags.withColumn("process_date", F.lit(month)), [(month,)])
    return table.read([(month,)])


def digital_attribute_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load monthly visit, login, device, identification and purchase attributes per customer and company.

    Overwrites all months, or only those from the month of ``since`` onward. A month that no longer has source
    rows is cleared.
    """
    inputs = Inputs(spark, data_dir)
    keys = alias_columns(process_date="month_start", id="id", company_id="company_id")
    is_digital = F.col("channel_class") == DIGITAL
    visit_flags = {"visited": F.lit(True), "logged_in": F.col("action") == "login"}
    access_flags = {
        **{
            f"device_{device}": F.upper(F.trim("device")) == device.upper()
            for device in DEVICES
        },
        **{
            f"{method}_identified": F.col("identified_by") == method
            for method in ("email", "account")
        },
    }
    purchase_flags = {"bought_digital": is_digital, "bought_store": ~is_digital}
    events = (
        inputs.browsing()
        .filter(in_or_after_month(since, "day"))
        .select(*keys, "session_id", *alias_columns(**visit_flags, **access_flags))
    )
    lines = (
        inputs.lines()
        .filter(in_or_after_month(since, "transaction_date"))
        .select(*keys, *alias_columns(**purchase_flags))
    )

    def aggregate_flags(*names: str) -> list[Column]:
        return [to_flag(F.bool_or(name)).alias(name) for name in names]

    customers = events.unionByName(lines, allowMissingColumns=True).groupBy(
        "process_date", "id", "company_id"
    )
    session_count = F.count_distinct("session_id").alias("sessions")
    customers = customers.agg(
        *aggregate_flags(*visit_flags),
        session_count,
        *aggregate_flags(*access_flags, *purchase_flags),
    )
    table = Warehouse.open(spark, database).table(
        "digital_attributes", ["process_date"], cluster_by=["id"]
    )
    table.replace_months(customers, since)
    return table.read().select(*customers.columns)
