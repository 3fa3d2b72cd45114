"""Track distribution drift in ticket line quantities and amounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import FIRST_MONTH, REPORT_MONTH
from clientela.functions import alias_columns
from clientela.functions.dates import Period, shift_month
from clientela.functions.parsing import read_number
from clientela.operators.distributions import (
    ks_distance,
    merge_summaries,
    quantile,
    summarize_distributions,
)
from clientela.plans.inputs import Inputs
from clientela.plans.quality.profiles import NUMBER_COLUMNS
from clientela.plans.summaries import (
    WINDOW_KEYS,
    WINDOW_LENGTHS,
    load_monthly_summaries,
    window_months,
)
from clientela.sources.warehouse import Warehouse


def build_window_profiles(
    summaries: DataFrame, months: Period, lengths: Sequence[int], lag_months: int
) -> DataFrame:
    """Compute each window's profile and drift over ``lag_months`` from summaries by ``source_month`` and company."""
    end_months = Period(shift_month(months.start, -lag_months), months.end)
    join_keys = [*WINDOW_KEYS, "company_id", "column_name"]
    window_summaries = summaries.join(
        window_months(summaries.sparkSession, end_months, lengths), "source_month"
    )
    windows = merge_summaries(window_summaries, [*WINDOW_KEYS, "company_id"])
    prior_windows = windows.withColumn(
        "month_start", F.add_months("month_start", lag_months)
    )
    prior_windows = prior_windows.select(
        *join_keys, *alias_columns(prior_count="value_count", prior_sketch="sketch")
    )
    return (
        windows.filter(months.contains("month_start"))
        .join(prior_windows, join_keys, "left")
        .select(
            *join_keys,
            "value_count",
            F.zeroifnull("prior_count").alias("prior_count"),
            "min_value",
            "max_value",
            *(
                quantile("sketch", percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
            ks_distance("sketch", "prior_sketch").alias("drift"),
        )
    )


def _summarize_by_month(lines: DataFrame) -> DataFrame:
    return summarize_distributions(
        lines,
        ["month_start", "company_id"],
        **{name: read_number(name) for name in NUMBER_COLUMNS},
    )


def period_quantile_drift(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    since: date | None = None,
    first_month: date = FIRST_MONTH,
    month: date = REPORT_MONTH,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    lag_months: int = 12,
) -> DataFrame:
    """Profile quantities and amounts over any range of months from stored summaries, and measure year-over-year drift.

    Counts, minimums and maximums of parseable values are exact. Quartiles are observed values with a rank error up to
    about 0.2%. ``drift`` is within about 0.01 of the Kolmogorov-Smirnov distance, or null if the prior window is empty.
    The first run stores the summaries. Later runs read lines only to refresh the months from ``since`` onward.
    """
    table = Warehouse.open(spark, database).table(
        "line_value_summaries", partition_by=["month_start"]
    )
    summaries = load_monthly_summaries(
        table, Inputs(spark, data_dir), _summarize_by_month, since
    )
    return build_window_profiles(
        summaries, Period(first_month, month), lengths, lag_months
    )
