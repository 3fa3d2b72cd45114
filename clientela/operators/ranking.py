"""Top-k selection and exact quantiles that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column
from clientela.operators.joins import skew_join

# Values are assigned to log-scale buckets about 0.4% wide; 18-digit values span roughly 20,000 buckets.
_RANGES_PER_LOG_UNIT = 256


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``rank_col``. If ``with_ties`` is set, tied rows share a rank.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    rank_expr = F.rank() if with_ties else F.row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def top_label(
    label: ColumnOrName, measure: ColumnOrName, where: Column | None = None
) -> Column:
    """Return an aggregate for the non-null label with the highest measure, breaking ties by smallest label."""
    label = as_column(label)
    is_eligible = label.isNotNull() if where is None else label.isNotNull() & where
    sort_key = F.struct((-as_column(measure)).alias("deficit"), label.alias("label"))
    return F.min(F.when(is_eligible, sort_key))["label"]


def quantile_cut_points(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    parts: int,
    weight: str | None = None,
) -> DataFrame:
    """Return exact quantiles per group as ``cuts``: the values at ranks ``ceil(n * k / parts)`` for ``0 < k < parts``.

    Each row counts ``weight`` times, or once by default. Values are pre-aggregated by frequency, and the
    distinct values are sorted in parallel across many narrow buckets. Only the bucket sizes are summed in
    a single task per group, to compute each bucket's offset.
    """
    double_value = F.col(value_col).cast("double")
    bucket = F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _RANGES_PER_LOG_UNIT
    )
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("count"))
    )
    counts = counts.withColumn("_range", bucket)

    group_window = Window.partitionBy(*keys)
    bucket_sizes = counts.groupBy(*keys, "_range").agg(F.sum("count").alias("_size"))
    offsets = bucket_sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("_rows"),
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    ranked = skew_join(counts, offsets, [*keys, "_range"], nulls_match=True)
    ranked = ranked.withColumn("_last", F.col("_offset") + running_count)

    def is_cut_point(k: Column) -> Column:
        target = F.col("_rows") * k
        return ((F.col("_last") - F.col("count")) * parts < target) & (
            target <= F.col("_last") * parts
        )

    cuts = ranked.select(
        *keys,
        value_col,
        F.explode(F.filter(F.lit(list(range(1, parts))), is_cut_point)),
    )
    return cuts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col)).alias("cuts")
    )
