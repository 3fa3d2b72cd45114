"""Accuracy tests for set and quantile sketches on inputs far larger than the sketch capacity."""

import pytest
from pyspark.sql import functions as F

from clientela.operators.distributions import (
    ks_distance,
    merge_summaries,
    quantile,
    summarize_distributions,
)
from clientela.operators.overlaps import (
    build_member_sketches,
    merge_member_sketches,
    estimate_overlap,
)


def pivot_by_side(df, column):
    return df.groupBy().pivot("side", ["a", "b"]).agg(F.first(column))


@pytest.mark.parametrize(
    ("start", "end"), [(400_000, 1_000_000), (599_990, 600_010), (0, 600_000)]
)
def test_overlap_error_for_large_sets_is_within_three_percent_of_union_size(
    spark, start, end
):
    a_df = spark.range(600_000).withColumn("side", F.lit("a"))
    b_df = spark.range(start, end).withColumn("side", F.lit("b"))
    monthly_sketches_df = build_member_sketches(
        a_df.union(b_df).withColumn("month", F.col("id") % 5), ["side", "month"], "id"
    )
    estimates = (
        pivot_by_side(merge_member_sketches(monthly_sketches_df, ["side"]), "members")
        .select(*estimate_overlap("a", "b"))
        .first()
    )
    assert tuple(estimates) == pytest.approx(
        (600_000 - start, start, end - 600_000), abs=0.03 * end
    )
    assert monthly_sketches_df.agg(F.max(F.length("members"))).first()[0] < 256 << 10


@pytest.mark.parametrize(
    ("other", "distance"),
    [
        ("id", 0),
        ("id + 100000", 0.2),
        ("id + 500000", 1),
        ("if(id % 2 = 0, -1, id)", 0.5),
    ],
)
def test_merged_sketches_approximate_exact_median_and_ks_distance(
    spark, other, distance
):
    values_df = spark.range(500_000).selectExpr(
        "id div 50000 AS month", f"stack(2, 'a', id, 'b', {other}) AS (side, n)"
    )
    monthly_sketches_df = summarize_distributions(
        values_df, ["side", "month"], amount=F.col("n"), never=F.lit(None)
    )
    merged_df = pivot_by_side(merge_summaries(monthly_sketches_df, ["side"]), "sketch")
    median, estimated_distance, sketch_bytes = merged_df.select(
        quantile("a", 0.5), ks_distance("a", "b"), F.length("a")
    ).first()
    assert float(median) == pytest.approx(
        250_000, abs=2000
    ) and estimated_distance == pytest.approx(distance, abs=0.01)
    assert (
        sketch_bytes < 60_000
        and monthly_sketches_df.filter("column_name = 'never'").isEmpty()
    )
