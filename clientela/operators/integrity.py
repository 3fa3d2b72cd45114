"""Pre-load and post-load data quality checks: freshness, key integrity and match coverage."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import Period
from clientela.functions.labels import empty_to_null
from clientela.functions.numbers import percent

PASSED, FAILED = "PASSED", "FAILED"


def gate_status(failed: Column) -> Column:
    """Return ``FAILED`` where the condition is true, otherwise ``PASSED``."""
    return F.when(failed, FAILED).otherwise(PASSED)


def check_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``null_key_rows``, ``duplicate_keys`` and ``surplus_rows`` per group.

    A duplicate key occurs more than once, and its surplus rows are those beyond the first. Both counts
    exclude rows with a null in any key column.
    """
    return (
        df.groupBy(*by, *keys)
        .agg(F.count("*").alias("_rows"))
        .groupBy(*by)
        .agg(*_key_count_aggregates(keys))
    )


def _key_count_aggregates(keys: Sequence[str]) -> list[Column]:
    row_count = F.col("_rows")
    has_null_key = reduce(or_, map(F.isnull, keys))
    return alias_columns(
        row_count=F.zeroifnull(F.sum(row_count)),
        null_key_rows=F.zeroifnull(F.sum(F.when(has_null_key, row_count))),
        duplicate_keys=F.count_if(~has_null_key & (row_count > 1)),
        surplus_rows=F.zeroifnull(F.sum(F.when(~has_null_key, row_count - 1))),
    )


def check_load(
    df: DataFrame, keys: Sequence[str], load_date_col: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Validate that a loaded table is non-empty, has no null load dates, and has unique, non-null keys.

    Returns one row with the ``check_keys`` counts, ``undated_rows``, the latest load date and ``accepted``.
    Raises ``ValueError`` listing any missing key, load date or ``expected`` columns.
    """
    missing_cols = [
        column
        for column in dict.fromkeys([*keys, load_date_col, *expected])
        if column not in df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"the table lacks the expected column {', '.join(missing_cols)}"
        )
    per_key_df = df.groupBy(*keys).agg(
        *alias_columns(
            _rows=F.count("*"),
            _undated=F.count_if(F.isnull(load_date_col)),
            _last=F.max(load_date_col),
        )
    )
    counts_df = per_key_df.agg(
        *_key_count_aggregates(keys),
        F.zeroifnull(F.sum("_undated")).alias("undated_rows"),
        F.max("_last").alias(f"last_{load_date_col}"),
    )
    violation_count = (
        F.col("null_key_rows") + F.col("duplicate_keys") + F.col("undated_rows")
    )
    return counts_df.withColumn(
        "accepted", (F.col("row_count") > 0) & (violation_count == 0)
    )


def check_freshness(
    df: DataFrame,
    by: Sequence[str],
    load_date_col: str,
    run_period: Period,
    tolerance_days: int = 1,
) -> DataFrame:
    """Return a ``status`` per group and ``run_date``, which passes if a load date is within the tolerance."""
    load_dates_df = df.select(*by, load_date_col).distinct()
    covered_days = F.explode_outer(
        F.sequence(load_date_col, F.date_add(load_date_col, tolerance_days))
    )
    covered_days = load_dates_df.select(*by, covered_days.alias("_day"))
    # The collected set is bounded by the number of days in the period, regardless of the group's row count.
    fresh_df = covered_days.groupBy(*by).agg(
        F.collect_set(F.when(run_period.contains("_day"), F.col("_day"))).alias(
            "_fresh"
        )
    )
    run_dates_df = fresh_df.withColumn(
        "run_date",
        F.explode(F.sequence(F.lit(run_period.start), F.lit(run_period.end))),
    )
    is_stale = ~F.array_contains("_fresh", F.col("run_date"))
    return run_dates_df.select(*by, "run_date", gate_status(is_stale).alias("status"))


def gate_decisions(results_df: DataFrame, run_col: str, rule_col: str) -> DataFrame:
    """Aggregate rule results per run into a stop flag, the stop reasons in rule order, and a JSON report.

    ``results_df`` must have one row per run and rule, with ``stop_process`` and ``stop_reason``.
    """
    detail_cols = [
        column for column in results_df.columns if column not in (run_col, rule_col)
    ]
    runs_df = results_df.groupBy(run_col).agg(
        F.sort_array(F.collect_list(F.struct(rule_col, *detail_cols))).alias("_rules")
    )
    return runs_df.select(
        run_col,
        F.array_contains("_rules.stop_process", True).alias("stop_process"),
        empty_to_null(F.array_join("_rules.stop_reason", " | ")).alias("stop_reason"),
        F.to_json("_rules").alias("results_json"),
    )


def summarize_run_history(
    log_df: DataFrame, rule_cols: Sequence[str], run_period: Period
) -> DataFrame:
    """Summarize a log of ``run_date`` and ``status`` per rule: runs, failures and the latest status."""
    failure_date = F.when(F.col("status") == FAILED, F.col("run_date"))
    return (
        log_df.filter(run_period.contains("run_date"))
        .groupBy(*rule_cols)
        .agg(
            F.count("*").alias("runs"),
            F.count(failure_date).alias("failures"),
            F.max_by("status", "run_date").alias("last_status"),
            F.min(failure_date).alias("first_failure_date"),
            F.max(failure_date).alias("last_failure_date"),
        )
    )


def match_coverage(
    df: DataFrame, keys: Sequence[str], is_matched: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct ``keys``, the ``matched_keys`` with at least one matched row, and ``match_pct``."""
    per_key_df = df.groupBy(*by, *keys).agg(F.bool_or(is_matched).alias("_matched"))
    counts_df = per_key_df.groupBy(*by).agg(
        *alias_columns(keys=F.count("*"), matched_keys=F.count_if("_matched"))
    )
    return counts_df.withColumn("match_pct", percent("matched_keys", "keys"))
