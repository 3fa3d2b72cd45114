"""Set overlap estimation using stored, bounded-size theta sketches.

HyperLogLog sketches only support union. A theta sketch (Dasgupta et al., "A Framework for Estimating Stream Expression
Cardinalities", 2016) retains the smallest hashes of its members, so it also supports intersection and difference.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, alias_columns

# A sketch retains 2**14 to 2**15 hashes in at most 256 KB. Counts are exact up to that capacity; beyond it, the
# standard error of an overlap is at most 0.8% of the union.
SKETCH_PRECISION = 14


def build_member_sketches(
    df: DataFrame, dimensions: Sequence[str], member_col: str
) -> DataFrame:
    """Build a ``members`` sketch per group from the non-null values of ``member_col``, which may be of any type."""
    member_hash = F.when(F.isnotnull(member_col), F.xxhash64(member_col))
    return df.groupBy(*dimensions).agg(
        F.theta_sketch_agg(member_hash, SKETCH_PRECISION).alias("members")
    )


def merge_member_sketches(
    sketches_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Roll up sketches to ``dimensions``. Nulls are ignored, and an all-null group gets an empty sketch."""
    return sketches_df.groupBy(*dimensions).agg(
        F.theta_union_agg("members", SKETCH_PRECISION).alias("members")
    )


def estimate_overlap(a: ColumnOrName, b: ColumnOrName) -> list[Column]:
    """Return the non-negative cardinality estimates ``both_est``, ``only_a_est`` and ``only_b_est`` for two sketches."""
    subsets = {
        "both": F.theta_intersection(a, b),
        "only_a": F.theta_difference(a, b),
        "only_b": F.theta_difference(b, a),
    }
    return [
        F.theta_sketch_estimate(sketch).alias(f"{name}_est")
        for name, sketch in subsets.items()
    ]


def members_by_combination(
    sketches_df: DataFrame,
    dimensions: Sequence[str],
    category_col: str,
    categories: Sequence[str],
) -> DataFrame:
    """Build a ``members`` sketch per group and ``combination``, of those in exactly that subset of ``categories``.

    Within a group, every member of a listed category belongs to exactly one combination. ``member_count`` is the
    number of categories in the combination. Keep ``categories`` short, as every non-empty subset is generated.
    """
    sketch_cols = {name: f"_side_{i}" for i, name in enumerate(categories)}

    def union_category(name: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col(category_col) == name, F.col("members")), SKETCH_PRECISION
        ).alias(sketch_cols[name])

    def build_combination(subset: Sequence[str]) -> Column:
        intersection = reduce(
            F.theta_intersection, (sketch_cols[name] for name in subset)
        )
        members = reduce(
            F.theta_difference,
            (sketch_cols[name] for name in categories if name not in subset),
            intersection,
        )
        return F.struct(
            *alias_columns(
                combination=F.lit("+".join(subset)),
                member_count=F.lit(len(subset)),
                members=members,
            )
        )

    structs = [
        build_combination(subset)
        for size in range(len(categories))
        for subset in combinations(categories, size + 1)
    ]
    return (
        sketches_df.groupBy(*dimensions)
        .agg(*map(union_category, categories))
        .select(*dimensions, F.inline(F.array(*structs)))
    )


def count_by_label(
    sketches_df: DataFrame, labels_df: DataFrame, default_labels_df: DataFrame
) -> DataFrame:
    """Estimate each group's ``members`` per ``dimension`` and ``label`` as ``members_est``, omitting zero counts.

    ``labels_df`` has a ``members`` sketch per label; labels must be disjoint within a dimension. ``default_labels_df``
    has one row per requested dimension, with the ``label`` for unlabelled members. Labels can change without rescanning
    the source rows. The trade-off is that an estimate uses only the hashes retained by both sketches: if no input set
    has more than ``n`` members, a count of ``c`` has a standard error of up to ``sqrt(c * n / 2**SKETCH_PRECISION)``.
    """
    labelled_df = merge_member_sketches(
        default_labels_df.join(labels_df.drop("label"), "dimension", "left"),
        ["dimension", "label"],
    )
    operands_df = labels_df.select(*labelled_df.columns).withColumn(
        "_inside", F.lit(True)
    )
    operands_df = operands_df.union(
        labelled_df.withColumn("_inside", F.lit(False))
    ).withColumnRenamed("members", "_side")
    # Sketch operations are CPU-intensive despite the low row count, so repartition to use all cores.
    repartitioned_df = sketches_df.repartition(
        sketches_df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df = repartitioned_df.withColumn(
        "dimension", default_labels_df.agg(F.collect_list("dimension")).scalar()
    )
    joined_df = repartitioned_df.withColumn("dimension", F.explode("dimension")).join(
        operands_df, "dimension"
    )
    intersection = F.when(F.col("_inside"), F.theta_intersection("members", "_side"))
    estimate = F.theta_sketch_estimate(
        intersection.otherwise(F.theta_difference("members", "_side"))
    ).alias("members_est")
    return joined_df.select(
        *sketches_df.drop("members").columns, "dimension", "label", estimate
    ).filter(F.col("members_est") > 0)
