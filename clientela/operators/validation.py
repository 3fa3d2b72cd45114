"""Sanity checks to run on a result before it is published.

Every ``check_*`` function returns one row of ``check_name``, ``observed`` and ``status``, and ``with_verdict``
combines them. Thresholds are compared using exact arithmetic.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import Period, month_start
from clientela.functions.labels import case_when
from clientela.functions.numbers import MONEY_TYPE, coalesce_zero, safe_divide, total
from clientela.operators.joins import with_group_totals
from clientela.operators.rows import union_all
from clientela.sources.control import build_date_spine, literal_table
from clientela.sources.workspace import materialize

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Reconciliation tolerances in percent: a difference passes up to the first, warns up to the second, then fails.
AGREEMENT_PCT, WARNING_PCT = Decimal("0.1"), 1


def validation_status(warn: Column, fail: Column | None = None) -> Column:
    """Return ``FAIL`` if ``fail`` is true, ``WARN`` if ``warn`` is true, and ``PASS`` otherwise."""
    return case_when(
        [(F.lit(False) if fail is None else fail, FAIL), (warn, WARN)], PASS
    )


def _run_check(
    df: DataFrame, name: str, observed: Column, warn: Column, fail: Column | None = None
) -> DataFrame:
    return df.agg(
        *alias_columns(
            check_name=F.lit(name),
            observed=observed.cast("bigint"),
            status=validation_status(warn, fail),
        )
    )


def check_row_count(
    df: DataFrame, expected: Column, tolerance_pct: int = 20
) -> DataFrame:
    """Fail if ``df`` is empty, and warn if its row count deviates from ``expected`` by more than ``tolerance_pct``.

    ``expected`` can be an aggregate expression or a literal.
    """
    row_count = F.count("*")
    return _run_check(
        df,
        "size",
        row_count,
        F.abs(row_count - expected) * 100 > expected * tolerance_pct,
        row_count == 0,
    )


def check_missing_months(df: DataFrame, month_col: str, period: Period) -> DataFrame:
    """Warn if any month in the period has no rows, and fail if more than half are missing."""
    present = df.select(month_col, F.lit(True).alias("_present")).distinct()
    date_spine = build_date_spine(df.sparkSession, period, month_col, "month").join(
        present, month_col, "left"
    )
    missing_count = F.count_if(F.isnull("_present"))
    return _run_check(
        date_spine,
        "periods",
        missing_count,
        missing_count > 0,
        missing_count * 2 > F.count("*"),
    )


def check_missing_members(
    df: DataFrame, dimension: str, expected: Sequence[str]
) -> DataFrame:
    """Warn if any expected member of the dimension has no rows."""
    present = df.select(dimension).filter(F.col(dimension).isin(*expected)).distinct()
    missing_count = len(set(expected)) - F.count("*")
    return _run_check(present, "dimensions", missing_count, missing_count > 0)


def check_nulls(df: DataFrame, column: str, max_pct: int = 5) -> DataFrame:
    """Warn if the column has any nulls, and fail if the null percentage exceeds ``max_pct``."""
    null_count = F.count_if(F.isnull(column))
    return _run_check(
        df,
        "nulls",
        null_count,
        null_count > 0,
        null_count * 100 > F.count("*") * max_pct,
    )


def check_outliers(df: DataFrame, measure: str) -> DataFrame:
    """Warn if ``flag_outliers`` flags any rows."""
    outlier_count = F.count_if("is_outlier")
    return _run_check(
        flag_outliers(df, measure), "outliers", outlier_count, outlier_count > 0
    )


def check_period_change(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    is_current: Column,
    is_prior: Column,
) -> DataFrame:
    """Check the period-over-period change of each group with a positive prior total.

    Warn if any total has at least halved or quadrupled, and fail if any change is below -90% or above +1000%.
    """
    current, prior = F.col("now"), F.col("before")
    totals = df.groupBy(*group_by).agg(
        *alias_columns(
            now=coalesce_zero(total(measure, is_current)),
            before=total(measure, is_prior),
        )
    )
    warn_count = F.count_if((current * 2 <= prior) | (current >= prior * 4))
    fail_count = F.count_if((current * 10 < prior) | (current > prior * 11))
    return _run_check(
        totals.filter(prior > 0), "change", warn_count, warn_count > 0, fail_count > 0
    )


def check_data_age(
    df: DataFrame, date_col: str, today: date, warn_days: int = 7, fail_days: int = 30
) -> DataFrame:
    """Check data freshness, measured in days since the latest date. Fail if there are no dates."""
    age_days = F.datediff(F.lit(today), F.max(date_col))
    return _run_check(
        df,
        "freshness",
        age_days,
        age_days > warn_days,
        age_days.isNull() | (age_days > fail_days),
    )


def with_verdict(checks: Iterable[DataFrame]) -> DataFrame:
    """Union the check results and add a ``verdict`` row with the worst status."""
    worst_status = validation_status(
        F.bool_or(F.col("status") == WARN), F.bool_or(F.col("status") == FAIL)
    )
    observed = F.when(F.grouping("check_name") == 0, F.max("observed"))
    results = (
        union_all(checks)
        .rollup("check_name")
        .agg(*alias_columns(observed=observed, status=worst_status))
    )
    return results.fillna("verdict", "check_name")


def flag_outliers(
    df: DataFrame, measure: str, group_by: Sequence[str] = (), factor: int = 10
) -> DataFrame:
    """Add ``group_mean``, ``times_mean`` and ``is_outlier``, which flags values above ``factor`` times the mean."""
    value = F.col(measure)
    scaled = value * F.col("_count")
    outlier_cols = alias_columns(
        group_mean=safe_divide("_sum", "_count"),
        times_mean=safe_divide(scaled, "_sum"),
        is_outlier=scaled > F.col("_sum") * factor,
    )
    return with_group_totals(
        df, group_by, _sum=F.sum(value), _count=F.count(value)
    ).select(*df.columns, *outlier_cols)


def reconcile(df: DataFrame, expected_col: str, actual_col: str) -> DataFrame:
    """Add the ``difference`` between actual and expected totals and its ``status``, both null if either total is."""
    difference = F.col(actual_col) - F.col(expected_col)
    scaled_diff = F.abs(difference) * 100
    baseline = F.abs(expected_col)
    status = F.when(
        difference.isNotNull(),
        validation_status(
            scaled_diff > baseline * AGREEMENT_PCT, scaled_diff > baseline * WARNING_PCT
        ),
    )
    return df.withColumns({"difference": difference.cast(MONEY_TYPE), "status": status})


def find_missing_days(
    df: DataFrame, member_col: str, date_col: str, expected_members: Sequence[str] = ()
) -> DataFrame:
    """Return the dates with no rows per member and month, between the table's first and last dates.

    Warn if any day is missing, and fail if more than half are. Expected members are reported even if they have no rows.
    """
    loaded = materialize(df.select(member_col, date_col).distinct())
    expected = literal_table(
        df.sparkSession, zip(expected_members), f"{member_col} string"
    )
    date_range = loaded.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    members = (
        loaded.select(member_col)
        .union(expected)
        .distinct()
        .withColumn("_span", date_range)
    )
    date_spine = members.select(member_col, F.explode("_span").alias(date_col))
    date_spine = date_spine.join(
        loaded.withColumn("_loaded", F.lit(True)), [member_col, date_col], "left"
    )

    missing_dates = F.sort_array(
        F.collect_list(F.when(F.isnull("_loaded"), F.col(date_col)))
    )
    day_count = F.count("*").cast("int")
    gap_count = F.array_size(missing_dates)
    return date_spine.groupBy(
        member_col, month_start(date_col).alias("month_start")
    ).agg(
        *alias_columns(
            expected_days=day_count,
            missing_days=gap_count,
            missing_dates=missing_dates,
            status=validation_status(gap_count > 0, gap_count * 2 > day_count),
        )
    )
