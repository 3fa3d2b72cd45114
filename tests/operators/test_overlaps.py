"""Tests for sketch-based overlap counts and label breakdowns, including sets far larger than the sketch capacity."""

import math

from pyspark.sql import functions as F

from clientela.operators.overlaps import (
    SKETCH_PRECISION,
    count_by_label,
    build_member_sketches,
    members_by_combination,
)
from clientela.operators.segments import member_combinations
from tests.comparison import rows

SHOPS = ("a", "b", "c")
DEFAULT_LABEL_SCHEMA = "dimension string, label string"


def collect_overlap_breakdown(visits_df, labels_df, default_labels_df):
    combinations_df = members_by_combination(
        build_member_sketches(visits_df, ["day", "shop"], "id"), [], "shop", SHOPS
    )
    counts_df = count_by_label(
        combinations_df,
        build_member_sketches(labels_df, ["dimension", "label"], "id"),
        default_labels_df,
    )
    return {
        tuple(key): count
        for *key, count in rows(counts_df, "combination", "label", "members_est")
    }


def test_estimates_are_within_four_standard_errors(spark, frame):
    num_customers = 300_000
    visits_df = spark.range(num_customers).select(
        "id", F.posexplode(F.lit(list(SHOPS))).alias("rarity", "shop")
    )
    visits_df = visits_df.filter("pmod(hash(id, shop), 2 + 3 * rarity) = 0").withColumn(
        "day", F.expr("id % 3")
    )
    labels_df = spark.range(0, num_customers, 2).selectExpr(
        "id", "'size' AS dimension", "if(id % 10 = 0, 'S', 'L') AS label"
    )

    exact = (
        member_combinations(visits_df, ["id"], "shop", SHOPS)
        .join(labels_df, "id", "left")
        .fillna("none", "label")
    )
    exact = {
        tuple(key): count
        for *key, count in exact.groupBy("combination", "label").count().collect()
    }
    estimates = collect_overlap_breakdown(
        visits_df, labels_df, frame([("size", "none")], DEFAULT_LABEL_SCHEMA)
    )
    assert estimates.keys() == exact.keys() and len(exact) == 21 and estimates != exact
    assert all(
        abs(estimates[key] - count)
        <= 4 * math.sqrt(count * num_customers / 2**SKETCH_PRECISION)
        for key, count in exact.items()
    )


def test_handles_duplicates_nulls_unlisted_categories_and_unlabelled_dimension(frame):
    visits = [
        (1, 1, "a"),
        (1, 1, "a"),
        (2, 1, "c"),
        (1, 2, "a"),
        (1, 2, "other"),
        (1, 3, None),
        (1, None, "b"),
    ]
    empty_labels_df = frame([], f"id int, {DEFAULT_LABEL_SCHEMA}")
    estimates = collect_overlap_breakdown(
        frame(visits, "day int, id int, shop string"),
        empty_labels_df,
        frame([("total", "all")], DEFAULT_LABEL_SCHEMA),
    )
    assert estimates == {("a+c", "all"): 1, ("a", "all"): 1}
