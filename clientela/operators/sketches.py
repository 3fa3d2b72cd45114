"""Cubes whose distinct counts can be rolled up.

Distinct counts are not additive: summing customers across months or units double-counts some of them.
Each cube cell therefore stores a HyperLogLog sketch, and sketches can be merged to estimate the union.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.numbers import total

# 2**14 registers: a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_PRECISION = 14

# Spark settings for building a cube. By default, a task with more than 128 groups falls back to sort-based
# aggregation instead of updating sketches in place. Sketches start small and grow with cardinality, so even
# this many use less memory than the task's input rows would.
CUBE_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000"}


def build_sketch_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sum_cols: Mapping[str, str],
    distinct_cols: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate by ``dimensions``, summing ``sum_cols`` and building a ``<name>_sketch`` for ``distinct_cols``.

    Both map output names to source columns. A sketch counts the column's distinct non-null values, of any
    type. ``extra_aggs`` are additional aggregate expressions.
    """
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
        ).alias(f"{name}_sketch")
        for name, column in distinct_cols.items()
    ]
    totals = [total(column).alias(name) for name, column in sum_cols.items()]
    return df.groupBy(*dimensions).agg(*totals, *sketches, *extra_aggs)


def roll_up(
    cube: DataFrame,
    grains: Sequence[Sequence[str]],
    sum_cols: Sequence[str],
    sketch_names: Sequence[str],
) -> DataFrame:
    """Roll the cube up to each grouping set in ``grains``. Dimensions outside a grouping set are null in its rows."""
    dimensions = dict.fromkeys(dimension for grain in grains for dimension in grain)
    sketches = [
        F.hll_union_agg(f"{name}_sketch").alias(f"{name}_sketch")
        for name in sketch_names
    ]
    return cube.groupingSets(grains, *dimensions).agg(
        *(total(name).alias(name) for name in sum_cols), *sketches
    )


def with_estimates(cube: DataFrame, sketch_names: Sequence[str]) -> DataFrame:
    """Replace each ``<name>_sketch`` with its estimated distinct count, ``<name>_est``."""
    estimates = {
        f"{name}_est": F.hll_sketch_estimate(f"{name}_sketch") for name in sketch_names
    }
    return cube.withColumns(estimates).drop(
        *(f"{name}_sketch" for name in sketch_names)
    )
