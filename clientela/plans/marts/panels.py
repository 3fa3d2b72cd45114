"""Dashboard panel aggregations. Each takes the stored customer mart, already filtered, and scans it once.

They also accept the wide mart, which has additional filter columns such as ``contactable``.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.business import DIGITAL, IN_STORE, OMNICHANNEL
from clientela.functions import alias_columns
from clientela.functions.dates import shift_month
from clientela.functions.labels import empty_to_null, upper_or_undefined
from clientela.functions.numbers import safe_divide, total
from clientela.operators.summaries import collapse_tail, share_of_total
from clientela.plans.inputs import CATEGORY_LEVELS
from clientela.plans.marts.activity import ACTIVITY_TYPES, ANY_CHANNEL, HISTORY_MONTHS

GENDERS = ("M", "F")


def _kpi_card_conditions(segment: Column) -> dict[str, Column]:
    """Return the filter condition for each KPI card, given the channel segment column."""
    is_active = segment.isNotNull()
    channels = {name: segment == name for name in (OMNICHANNEL, DIGITAL, IN_STORE)}
    return {
        ANY_CHANNEL: is_active,
        **channels,
        **{name: is_active & (F.col("gender") == name) for name in GENDERS},
    }


def kpi_cards(mart: DataFrame) -> DataFrame:
    """Count active customers in total, by channel and by gender, with shares and month-over-month change."""
    current = _kpi_card_conditions(F.col("channel_segment"))
    prior = _kpi_card_conditions(F.col("channel_segment_prior"))
    cards = []
    for name in current:
        current_count = F.count_if(current[name])
        prior_count = F.count_if(prior[name])
        denominator = (
            F.count("*") if name == ANY_CHANNEL else F.count_if(current[ANY_CHANNEL])
        )
        metrics = alias_columns(
            card=F.lit(name),
            customers=current_count,
            customers_prior=prior_count,
            share=safe_divide(current_count, denominator),
            change_ratio=safe_divide(current_count - prior_count, prior_count),
        )
        cards.append(F.struct(*metrics))
    return mart.agg(F.array(*cards).alias("cards")).select(F.inline("cards"))


def _count_active_by_label(mart: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    unpivoted = mart.unpivot(
        "channel_segment", alias_columns(**labels), "dimension", "label"
    ).dropna(subset=["label"])
    return unpivoted.groupBy("dimension", "label").agg(
        F.count("channel_segment").alias("customers")
    )


def customer_distributions(mart: DataFrame) -> DataFrame:
    """Compute active customer counts and shares by value tier, age band and birth cohort."""
    counts = _count_active_by_label(
        mart, {name: F.col(name) for name in ("tier", "age_band", "birth_cohort")}
    )
    return counts.withColumn("share", share_of_total("customers", ["dimension"]))


def collapsed_shares(mart: DataFrame) -> DataFrame:
    """Compute active customer counts and shares by region and by interest, collapsing the long tail into one label."""
    labels = {
        "region": upper_or_undefined("region"),
        "interest_segment": upper_or_undefined(empty_to_null("interest_segment")),
    }
    collapsed = collapse_tail(
        _count_active_by_label(mart, labels), ["dimension"], "label", "customers"
    )
    return collapsed.withColumn("share", share_of_total("customers", ["dimension"]))


def activity_trend(mart: DataFrame, month: date) -> DataFrame:
    """Count active customers for each of the 13 months ending at the mart's ``month``, in total and by channel type."""
    points = [
        F.struct(
            F.lit(shift_month(month, month_no - HISTORY_MONTHS)).alias("month_start"),
            F.lit(label).alias("activity_type"),
            F.lit(month_no).alias("month_no"),
            F.zeroifnull(F.sum(f"{prefix}_{month_no}")).alias("customers"),
        )
        for prefix, label in ACTIVITY_TYPES.items()
        for month_no in range(1, HISTORY_MONTHS + 1)
    ]
    return mart.agg(F.array(*points).alias("points")).select(F.inline("points"))


def spend_per_buyer(mart: DataFrame) -> DataFrame:
    """Compute active customers' spend per distinct buyer for each label at each product category level."""
    category_spend = mart.dropna(subset=["channel_segment"]).select(
        "id", F.inline("category_spend")
    )
    exploded = category_spend.select(
        "id",
        "amount",
        F.posexplode(F.array(*CATEGORY_LEVELS)).alias("position", "label"),
    )
    by_category = exploded.dropna(subset=["label"]).groupBy(
        (F.col("position") + 1).alias("category_level"), "label"
    )
    spend = by_category.agg(
        *alias_columns(amount=total("amount"), buyers=F.count_distinct("id"))
    )
    return spend.withColumn("spend_per_buyer", safe_divide("amount", "buyers"))
