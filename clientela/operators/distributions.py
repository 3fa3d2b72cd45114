"""Distributions of amounts and their drift over any period, computed from stored summaries of bounded size.

A summary holds an exact count, minimum and maximum, and a KLL sketch (Karnin, Lang and Liberty, "Optimal Quantile
Approximation in Streams", 2016): a weighted sample that can be merged without increasing its error. Sketch compaction
is randomized, so beyond a few thousand values quantiles may differ slightly between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, alias_columns
from clientela.functions.numbers import from_cents, to_cents

# A sketch retains up to three times this many values (about 50 KB), with a normalized rank error within 0.2%.
SKETCH_SIZE = 2048

# Number of quantiles per distribution used in a comparison. Adds an error of at most 1 / _DRIFT_STEPS.
_DRIFT_STEPS = 250


def summarize_distributions(
    df: DataFrame, dimensions: Sequence[str], **amounts: Column
) -> DataFrame:
    """Compute ``value_count``, ``min_value``, ``max_value`` and ``sketch`` per group and non-empty ``column_name``.

    All amounts are aggregated in a single scan, and only the resulting summaries are unpivoted into rows.
    """
    summaries = [
        F.struct(
            *alias_columns(column_name=F.lit(name), value_count=F.count(name)),
            *alias_columns(
                min_value=from_cents(F.min(name)), max_value=from_cents(F.max(name))
            ),
            F.kll_sketch_agg_bigint(name, SKETCH_SIZE).alias("sketch"),
        )
        for name in amounts
    ]
    cents_df = df.select(
        *dimensions, *(to_cents(amount).alias(name) for name, amount in amounts.items())
    )
    return (
        cents_df.groupBy(*dimensions)
        .agg(F.inline(F.array(*summaries)))
        .filter(F.col("value_count") > 0)
    )


def merge_summaries(summaries: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Roll up summaries to the coarser grain given by ``dimensions``."""
    return summaries.groupBy(*dimensions, "column_name").agg(
        *alias_columns(
            value_count=F.sum("value_count"),
            min_value=F.min("min_value"),
            max_value=F.max("max_value"),
        ),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )


def quantile(sketch: ColumnOrName, probability: float) -> Column:
    """Return the approximate quantile at ``probability``. The result is always an observed amount."""
    return from_cents(F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)))


def ks_distance(sketch: ColumnOrName, other_sketch: ColumnOrName) -> Column:
    """Return the Kolmogorov-Smirnov distance: the maximum difference between the two empirical CDFs.

    The result is 0 for identical distributions, 1 for non-overlapping ones, and null if either sketch is null.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(step + 0.5) / _DRIFT_STEPS}D' for step in range(_DRIFT_STEPS))})"
    )

    def cdf_steps(sketch_col: ColumnOrName, sign: int) -> Column:
        values = F.kll_sketch_get_quantile_bigint(sketch_col, probabilities)
        return F.transform(
            values,
            lambda value: F.struct(*alias_columns(value=value, sign=F.lit(sign))),
        )

    def merge(acc: Column, step: Column) -> Column:
        # Handle ties: only measure the gap once both CDFs have applied all their steps at a value.
        completed_gap = F.when(step["value"] != acc["value"], F.abs(acc["gap"]))
        max_gap = F.greatest(acc["widest"], completed_gap)
        return F.struct(
            *alias_columns(
                value=step["value"], gap=acc["gap"] + step["sign"], widest=max_gap
            )
        )

    initial = F.struct(
        *alias_columns(value=F.lit(None).cast("bigint"), gap=F.lit(0), widest=F.lit(0))
    )
    return (
        F.aggregate(
            F.sort_array(F.concat(cdf_steps(sketch, 1), cdf_steps(other_sketch, -1))),
            initial,
            merge,
        )["widest"]
        / _DRIFT_STEPS
    )
