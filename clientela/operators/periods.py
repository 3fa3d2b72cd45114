"""Period-over-period comparisons.

Comparisons are anchored on the data rather than the current date: the anchor is the last calendar month
ending on or before the maximum date, so a partially loaded month is never compared with a complete one.
A period with no rows is null, not 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import (
    Period,
    last_closed_month,
    month_start,
    calendar_months_between,
)
from clientela.functions.labels import case_when
from clientela.functions.numbers import MONEY_TYPE, percent_change, safe_divide, total
from clientela.operators.joins import with_group_totals
from clientela.sources.workspace import materialize

# Trend labels, based on the last value of a series compared with its first.
RISING = "creciente"
FALLING = "decreciente"
STEADY = "estable"


def _anchored_monthly_totals(
    df: DataFrame, dimensions: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Return monthly ``_amount`` totals with ``anchor_month``, ``_first_month`` and ``_age`` (months before the anchor).

    The totals are materialized with their maximum dates, so the facts are scanned only once.
    """
    monthly_df = df.groupBy(*dimensions, month_start(date_col).alias("_month"))
    monthly_df = materialize(
        monthly_df.agg(
            *alias_columns(_amount=total(amount_col), _last_day=F.max(date_col))
        )
    )
    anchor_month = last_closed_month(F.max("_last_day"))
    anchored_df = with_group_totals(
        monthly_df, [], anchor_month=anchor_month, _first_month=F.min("_month")
    )
    return anchored_df.withColumn(
        "_age", calendar_months_between("anchor_month", "_month")
    )


def _sum_months(num_months: Column | int, skipping: Column | int = 0) -> Column:
    """Return an aggregate that sums the ``num_months`` months ending ``skipping`` months before the anchor."""
    return total(
        "_amount", (F.col("_age") >= skipping) & (F.col("_age") < skipping + num_months)
    )


def latest_month_change(
    df: DataFrame, dimensions: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute the month-over-month and year-over-year change for the anchor month."""
    totals_df = _anchored_monthly_totals(df, dimensions, date_col, amount_col).groupBy(
        *dimensions, "anchor_month"
    )
    totals_df = totals_df.agg(
        *alias_columns(
            amount=_sum_months(1),
            amount_prev_month=_sum_months(1, 1),
            amount_prev_year=_sum_months(1, 12),
        )
    )
    return totals_df.withColumns(
        {
            "mom_pct": percent_change("amount", "amount_prev_month"),
            "yoy_pct": percent_change("amount", "amount_prev_year"),
        }
    )


def standard_period_totals(
    df: DataFrame, dimensions: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute totals for the trailing 1, 3 and 12 months, QTD, YTD, the previous quarter and the prior-year YTD."""
    month_of_year = F.month("anchor_month")
    month_of_quarter = (month_of_year - 1) % 3 + 1
    agg_exprs = alias_columns(
        amount_1m=_sum_months(1),
        amount_3m=_sum_months(3),
        amount_12m=_sum_months(12),
        amount_qtd=_sum_months(month_of_quarter),
        amount_ytd=_sum_months(month_of_year),
        amount_prev_quarter=_sum_months(3, skipping=month_of_quarter),
        amount_prev_ytd=_sum_months(month_of_year, skipping=12),
    )
    totals_df = (
        _anchored_monthly_totals(df, dimensions, date_col, amount_col)
        .groupBy(*dimensions, "anchor_month")
        .agg(*agg_exprs)
    )
    return totals_df.withColumn(
        "ytd_pct", percent_change("amount_ytd", "amount_prev_ytd")
    )


def year_on_year(
    df: DataFrame, dimensions: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compare the trailing ``window_months`` with the same months a year earlier.

    The window is as long as the history allows, up to 12 months. The result is empty if there are
    12 months of history or fewer.
    """
    history_months = calendar_months_between("anchor_month", "_first_month") + 1
    monthly_df = _anchored_monthly_totals(
        df, dimensions, date_col, amount_col
    ).withColumn("window_months", F.least(history_months - 12, F.lit(12)))
    window_months = F.col("window_months")
    totals_df = monthly_df.filter(window_months >= 1).groupBy(
        *dimensions, "window_months"
    )
    totals_df = totals_df.agg(
        *alias_columns(
            amount=_sum_months(window_months),
            amount_prev_year=_sum_months(window_months, skipping=12),
        )
    )
    return totals_df.withColumn("yoy_pct", percent_change("amount", "amount_prev_year"))


def with_series_context(
    monthly_df: DataFrame, keys: Sequence[str], month_col: str, amount_col: str
) -> DataFrame:
    """Add a running total, a three-row moving average, and the previous and next amounts.

    Expects one row per key and month. Missing months are not filled in; ``months_since_previous`` exposes gaps.
    """
    series_window = Window.partitionBy(*keys).orderBy(month_col)
    moving_window = series_window.rowsBetween(-2, 0)
    return monthly_df.withColumns(
        {
            "running_total": F.sum(amount_col).over(series_window).cast(MONEY_TYPE),
            "moving_avg": safe_divide(
                F.sum(amount_col).over(moving_window),
                F.count(amount_col).over(moving_window),
            ),
            "previous_amount": F.lag(amount_col).over(series_window),
            "next_amount": F.lead(amount_col).over(series_window),
            "months_since_previous": calendar_months_between(
                month_col, F.lag(month_col).over(series_window)
            ),
        }
    )


def series_summary(
    monthly_df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    amount_col: str,
    current: Period,
    prior: Period,
) -> DataFrame:
    """Summarize the current period per key: total, change from the prior period, best and worst month, and trend.

    Expects one row per key and month. Keys with no rows in the current period are dropped. Ties for best or
    worst month go to the earliest month.
    """
    in_current = current.contains(month_col)
    amount = F.col(amount_col)
    best = F.min(F.when(in_current, F.struct(-amount, month_col, amount_col)))
    worst = F.min(F.when(in_current, F.struct(amount_col, month_col)))
    first_amount, last_amount = (
        agg_fn(amount_col, F.when(in_current, F.col(month_col)))
        for agg_fn in (F.min_by, F.max_by)
    )
    current_total = total(amount_col, in_current)
    prior_total = total(amount_col, prior.contains(month_col))
    agg_exprs = alias_columns(
        total=current_total,
        total_prior=prior_total,
        change_pct=percent_change(current_total, prior_total),
        best_month=best[month_col],
        best_amount=best[amount_col],
        worst_month=worst[month_col],
        worst_amount=worst[amount_col],
        trend=case_when(
            [
                (last_amount > first_amount, RISING),
                (last_amount < first_amount, FALLING),
            ],
            STEADY,
        ),
    )
    return monthly_df.groupBy(*keys).agg(*agg_exprs).dropna(subset=["total"])
