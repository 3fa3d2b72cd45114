"""Helpers for joining facts to dimensions, catalogs and totals.

None of these joins uses a broadcast hint. Spark broadcasts a side whose size is under its threshold, checked
at planning time and again at runtime once that side is computed, and otherwise shuffles both sides.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns

# Spark's planning time for expanding a struct is quadratic in the number of fields.
_FIELDS_PER_STRUCT = 100


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join facts to a dimension on keys that may be heavily skewed, such as by a best-selling product.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but skips this optimization
    when an aggregation before or after the join shares its partitioning, as a deduplicated dimension
    would. Adding a hash of the keys to the join condition gives the join its own shuffles, and lets the
    sort compare numbers instead of strings.
    """
    fact_types = dict(fact_df.dtypes)
    dim_types = dict(dim_df.dtypes)
    for key in keys:
        if fact_types[key] != dim_types[key]:
            raise TypeError(
                f"{key} is {fact_types[key]} on one side and {dim_types[key]} on the other"
            )
    key_aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())]
    for key, dim_key in key_aliases.items():
        conditions.append(
            F.equal_null(key, dim_key) if nulls_match else F.col(key) == F.col(dim_key)
        )
    return fact_df.join(dim_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold, without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_snapshots(
    spine_df: DataFrame, source_dfs: Sequence[DataFrame], key: str = "id"
) -> DataFrame:
    """Left-join sources with one row per key onto the spine, reusing one partitioning for all joins.

    Each source's columns are packed into a few structs, which are copied as a unit and expanded at the
    end. Otherwise every join would copy all previously joined columns field by field.
    """
    joined_df, struct_cols = spine_df, []
    for source_df in source_dfs:
        column_batches = batched(
            (f"`{column}`" for column in source_df.columns if column != key),
            _FIELDS_PER_STRUCT,
        )
        structs = {
            f"_part_{i}": ", ".join(fields)
            for i, fields in enumerate(column_batches, start=len(struct_cols))
        }
        source_df = source_df.selectExpr(
            key, *(f"struct({fields}) AS {name}" for name, fields in structs.items())
        )
        joined_df, struct_cols = joined_df.join(source_df, key, "left"), [
            *struct_cols,
            *structs,
        ]
    return joined_df.select(*spine_df.columns, *(f"{name}.*" for name in struct_cols))


def current_and_prior(
    monthly_df: DataFrame, current_date: date, prior_date: date, **values: Column
) -> DataFrame:
    """Pivot each value into ``<name>`` and ``<name>_prior`` per ``id``, for the current and prior ``process_date``.

    Missing values are null. An id may have several rows per date, provided each value is non-null in only
    one of them. Both dates are read in a single scan.
    """
    dates_by_suffix = {"": current_date, "_prior": prior_date}
    agg_exprs = [
        F.max(F.when(F.col("process_date") == process_date, value)).alias(name + suffix)
        for name, value in values.items()
        for suffix, process_date in dates_by_suffix.items()
    ]
    return (
        monthly_df.filter(F.col("process_date").isin(current_date, prior_date))
        .groupBy("id")
        .agg(*agg_exprs)
    )


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, or table-level aggregates if ``group_cols`` is empty.

    Aggregates and joins back, because a window would process each group in a single task. This reads
    ``df`` twice, so materialize it first if it is expensive to compute.
    """
    return join_totals(
        df, df.groupBy(*group_cols).agg(*alias_columns(**aggregates)), group_cols
    )


def join_totals(
    df: DataFrame, totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the columns of ``totals_df``, which has one row per group, or a single row if ``group_cols`` is empty."""
    if group_cols:
        return skew_join(df, totals_df, group_cols, nulls_match=True)
    return df.withColumn("_totals", totals_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_totals.*"
    )


def canonicalize(
    df: DataFrame, aliases_df: DataFrame, alias_col: str, canonical_col: str
) -> DataFrame:
    """Add ``canonical_col`` by looking up ``alias_col`` in ``aliases_df``, falling back to the original value.

    If an alias maps to several names, the first in sort order is used.
    """
    lookup_df = aliases_df.groupBy(alias_col).agg(
        F.min(canonical_col).alias(canonical_col)
    )
    return skew_join(df, lookup_df, [alias_col]).withColumn(
        canonical_col, F.coalesce(canonical_col, alias_col)
    )


def tag_by_hierarchy(
    df: DataFrame,
    catalog_df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, str],
    **tags: Column,
) -> DataFrame:
    """Aggregate the catalog into ``tags`` per category and join them to ``df`` without duplicating rows.

    ``keys`` must match exactly. ``levels`` maps columns of ``df`` to catalog columns, matched case-insensitively.
    """
    level_keys = [f"_level_{i}" for i in range(len(levels))]
    categories_df = catalog_df.withColumns(
        dict(zip(level_keys, map(F.upper, levels.values()), strict=True))
    )
    normalized_df = df.withColumns(
        dict(zip(level_keys, map(F.upper, levels), strict=True))
    )
    tags_df = categories_df.groupBy(*keys, *level_keys).agg(*alias_columns(**tags))
    return skew_join(normalized_df, tags_df, [*keys, *level_keys]).drop(*level_keys)
