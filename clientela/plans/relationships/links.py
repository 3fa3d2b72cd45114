"""Graph analysis of source-provided customer links: deduplication, node degrees, households and families."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import REPORT_MONTH, RUN_DATE
from clientela.functions import alias_columns
from clientela.functions.dates import ONE_DAY
from clientela.operators.graph import (
    both_directions,
    connected_components,
    degrees,
    normalize_edges,
)
from clientela.operators.joins import skew_join
from clientela.plans.inputs import Inputs
from clientela.sources.tables import read_table

ENDPOINT_COLUMNS = ("person_1", "person_2")

# Relation types: very likely and likely partners, parent and child, grandparent and grandchild, and other.
PARTNER_KEYWORD = "PAREJA"
VERY_LIKELY_PARTNERS = "PAREJA MUY PROBABLE"
LIKELY_PARTNERS = "PAREJA PROBABLE"
PARENT_AND_CHILD = "PADRE - HIJO"
GRANDPARENT = "ABUELO - NIETO"
NOT_FAMILY = "OTRO"

# Link intensity levels.
WEAK, MEDIUM, STRONG = "BAJO", "MEDIO", "ALTA"


def _read_family_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_links").filter(
        F.col("relation_type") != NOT_FAMILY
    )


def canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links to one row per unordered pair of people, keeping the latest record by ``last_seen``."""
    links = normalize_edges(
        read_table(spark, data_dir, "customer_links"), *ENDPOINT_COLUMNS
    )
    attribute_columns = ("relation_type", "intensity", "last_seen")
    latest_record = F.min(F.struct(-F.unix_date("last_seen"), *attribute_columns))
    return links.groupBy(*alias_columns(person_a="low", person_b="high")).agg(
        *(latest_record[column].alias(column) for column in attribute_columns),
        F.count("*").alias("source_rows"),
        (F.min("ascending") != F.max("ascending")).alias("both_directions"),
    )


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's distinct neighbours, in total and by link type, to identify highly connected people."""
    node_degrees = degrees(
        read_table(spark, data_dir, "customer_links"),
        *ENDPOINT_COLUMNS,
        partner_links=F.col("relation_type").contains(PARTNER_KEYWORD),
        parent_child_links=F.col("relation_type") == PARENT_AND_CHILD,
        strong_links=F.col("intensity") == STRONG,
    )
    return node_degrees.withColumnRenamed("node", "person_id")


def family_neighbours(
    spark: SparkSession,
    data_dir: str,
    month: date = REPORT_MONTH,
    today: date = RUN_DATE,
    recent_days: int = 90,
) -> DataFrame:
    """List each person's recent medium or strong family links, with both ages and a same-district flag."""
    is_eligible = F.col("intensity").isin(MEDIUM, STRONG) & (
        F.col("last_seen") >= today - recent_days * ONE_DAY
    )
    edges = both_directions(
        _read_family_links(spark, data_dir).filter(is_eligible), *ENDPOINT_COLUMNS
    )
    edges = edges.groupBy(
        *alias_columns(person_id="node", neighbour_id="neighbour"), "relation_type"
    )
    edges = edges.agg(F.max("last_seen").alias("last_seen"))
    demographics = Inputs(spark, data_dir).people(month, "age", "district")
    for prefix in ("person", "neighbour"):
        edges = skew_join(
            edges,
            demographics.toDF(f"{prefix}_id", f"{prefix}_age", f"{prefix}_district"),
            [f"{prefix}_id"],
        )
    same_district = F.col("person_district") == F.col("neighbour_district")
    return edges.withColumn("same_district", same_district).drop(
        "person_district", "neighbour_district"
    )


def household_profile(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Estimate each person's household size, birth cohorts and age range from their direct family links."""
    edges = both_directions(_read_family_links(spark, data_dir), *ENDPOINT_COLUMNS)
    members = edges.select(
        *alias_columns(person_id="node", id=F.explode(F.array("node", "neighbour")))
    ).distinct()
    enriched_members = skew_join(
        members, Inputs(spark, data_dir).people(month, "birth_cohort", "age"), ["id"]
    )
    cohorts = F.sort_array(F.collect_set("birth_cohort"))
    aggregations = alias_columns(
        household_size=F.count("*"),
        cohorts=cohorts,
        cohort_count=F.array_size(cohorts),
        min_age=F.min("age"),
        max_age=F.max("age"),
    )
    return enriched_members.groupBy("person_id").agg(*aggregations)


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into families using connected components, so a campaign can target each family once."""
    families = connected_components(
        _read_family_links(spark, data_dir), *ENDPOINT_COLUMNS
    )
    return families.select(
        *alias_columns(person_id="node", family_id="component", family_size="size")
    )
