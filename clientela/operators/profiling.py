"""Profiles of large tables, for a data catalog. Each profile covers all its columns in one scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from clientela.functions import ColumnOrName, alias_columns
from clientela.functions.dates import month_start, calendar_months_between
from clientela.functions.numbers import percent, safe_divide, rounded_percent
from clientela.operators.joins import skew_join, with_group_totals
from clientela.operators.ranking import quantile_cut_points, top_k_per_group
from clientela.sources.control import collect_bounded, literal_table
from clientela.sources.workspace import materialize

QUARTILES = ("p25", "p50", "p75")


def volume_profile(
    df: DataFrame,
    date_col: str,
    load_date_col: str,
    group_by: Sequence[str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Return the row count, distinct counts, date coverage and maximum load delay per month and group.

    ``distinct_cols`` maps each output name to the column whose distinct values are counted.
    """
    return df.groupBy(month_start(date_col).alias("month_start"), *group_by).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_cols.items()
        ),
        # Count days with a day-of-month bitmask to avoid another distinct aggregation.
        F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, day({date_col}))")))
        .cast("bigint")
        .alias("days"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.max(F.datediff(load_date_col, date_col)).alias("max_delay_days"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the row count, null count, null percentage and exact distinct count for each column."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(_cast_to_string, df.schema.fields))).alias(
            "position", "value"
        )
    )
    counts = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns = literal_table(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    null_pct = rounded_percent("null_rows", "total_rows").alias("null_pct")
    profile = columns.join(counts, "position", "left").fillna(0)
    return profile.select(
        "column_name", "total_rows", "null_rows", null_pct, "distinct_values"
    )


def _cast_to_string(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    return (
        column.cast("string")
        if isinstance(field.dataType, AtomicType)
        else F.to_json(column)
    )


def _value_counts(
    df: DataFrame, columns: Sequence[ColumnOrName], group_by: Sequence[str]
) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` per ``column_name`` and group."""
    unpivoted = df.unpivot(
        list(group_by), list(columns), "column_name", "value"
    ).dropna(subset=["value"])
    return unpivoted.groupBy("column_name", *group_by, "value").agg(
        F.count("*").alias("frequency")
    )


def category_profile(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str], top_n: int = 30
) -> DataFrame:
    """Return the most frequent non-null values per column and group, with their percentage of non-null rows."""
    keys = ["column_name", *group_by]
    counts = materialize(
        _value_counts(
            df, [F.col(name).cast("string").alias(name) for name in columns], group_by
        )
    )
    totals = counts.groupBy(*keys).agg(F.sum("frequency").alias("_filled"))
    top_values = top_k_per_group(
        counts, keys, [F.desc("frequency"), "value"], top_n, "value_rank"
    )
    shares = skew_join(top_values, totals, keys, nulls_match=True).withColumn(
        "pct", percent("frequency", "_filled")
    )
    return shares.select(*keys, "value_rank", "value", "frequency", "pct")


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    read: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return the count, mean, min, max and quartiles for each column and group that has numeric values.

    ``read`` parses a stored value into a number or null. Prices and quantities repeat, so values are
    pre-aggregated by frequency. Each distinct value is then parsed once, and exact quartiles are cheaper
    than building a quantile sketch over every row.
    """
    keys = ["column_name", *group_by]
    frequency = F.col("frequency")
    counts = materialize(
        _value_counts(df, columns, group_by).withColumn("value", read("value"))
    )
    counts = counts.dropna(subset=["value"])
    statistics = counts.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        safe_divide(F.sum(F.col("value") * frequency), F.sum(frequency)).alias(
            "mean_value"
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = quantile_cut_points(counts, keys, "value", parts=4, weight="frequency")
    quartiles = quartiles.select(
        *keys, *(F.col("cuts")[i].alias(name) for i, name in enumerate(QUARTILES))
    )
    return skew_join(statistics, quartiles, keys, nulls_match=True)


def sampled_day_profile(
    df: DataFrame,
    date_col: str,
    days_per_month: int = 3,
    num_months: int = 12,
    seed: int = 0,
    **measures: Column,
) -> DataFrame:
    """Compute the measures for a random sample of full days from each of the table's most recent months.

    Days are ordered by a hash of the seed and date, so sampling is uniform and reproducible. The sampled
    dates are applied as a literal filter, which enables partition pruning on date-partitioned tables.
    """
    days = with_group_totals(
        df.select(date_col).dropna().distinct(), [], _latest=F.max(date_col)
    )
    days = days.filter(
        calendar_months_between("_latest", date_col) < num_months
    ).withColumn("month_start", month_start(date_col))
    month_window = Window.partitionBy("month_start")
    days = days.withColumn(
        "days_available", F.count("*").over(month_window).cast("int")
    )
    sample = top_k_per_group(
        days,
        ["month_start"],
        [F.xxhash64(F.lit(seed), date_col), date_col],
        days_per_month,
        "_lot",
    )
    sample = sample.select(
        "month_start",
        F.row_number().over(month_window.orderBy(date_col)).alias("draw_no"),
        "days_available",
        date_col,
    )
    sample_rows = collect_bounded(sample, days_per_month * num_months, "sampled days")

    metrics = (
        df.filter(F.col(date_col).isin([row[date_col] for row in sample_rows]))
        .groupBy(date_col)
        .agg(*alias_columns(**measures))
    )
    profile = literal_table(df.sparkSession, sample_rows, sample.schema).join(
        metrics, date_col
    )
    return profile.select(*sample.columns, *measures).withColumnRenamed(
        date_col, "sample_date"
    )
