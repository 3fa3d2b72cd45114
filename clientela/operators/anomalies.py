"""Anomaly detection for daily time series with weekly seasonality.

Baselines and spreads are medians, so they are robust to the anomalies themselves. A series has one row per day, so
window partitions are bounded by the number of calendar days.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clientela.functions.dates import Period, week_start
from clientela.functions.labels import case_when

NO_HISTORY = "NO_HISTORY"
OUTAGE = "OUTAGE"
HIGH = "HIGH"
LOW = "LOW"
OK = "OK"

# A median of deviations from medians can halve a cent twice, which needs four decimal places.
_DECIMAL_TYPE = "decimal(22,4)"


def fill_missing_days(
    daily: DataFrame, series: DataFrame, date_col: str, period: Period
) -> DataFrame:
    """Return a row per day for each distinct ``series``. Days missing from ``daily`` are flagged ``silent``, with nulls."""
    calendar = series.withColumn(
        date_col, F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))
    )
    return calendar.join(
        daily.withColumn("silent", F.lit(False)), calendar.columns, "left"
    ).fillna(True, "silent")


def with_trailing_baseline(
    daily: DataFrame, keys: Sequence[str], date_col: str, weeks: int = 8
) -> DataFrame:
    """Add an exact baseline computed from preceding days. Requires an ``observed`` amount for every day.

    ``expected`` is the median for the same weekday over the previous ``weeks`` weeks, and ``spread`` is the median
    absolute deviation of observed from expected over all days in those weeks. Each is null until its window is full.
    """
    weekday_window = Window.partitionBy(*keys, F.weekday(date_col)).orderBy(date_col)
    daily = daily.repartition(*keys).withColumn(
        "expected", _trailing_median(F.col("observed"), weekday_window, weeks)
    )
    deviation = F.abs(F.col("observed") - F.col("expected"))
    return daily.withColumn(
        "spread",
        _trailing_median(
            deviation, Window.partitionBy(*keys).orderBy(date_col), 7 * weeks
        ),
    )


def with_median_polish_baseline(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    iterations: int = 3,
    min_weeks: int = 8,
) -> DataFrame:
    """Add a baseline fitted to the whole series, including later days. Requires an ``observed`` amount for every day.

    ``expected`` is the week's level plus the weekday effect, fitted by Tukey's median polish. Unlike a trailing
    baseline, it tracks growth and seasonal peaks from their first week. ``spread`` is the series' median absolute
    residual. Zero residuals are excluded, since a series that is mostly 0 would otherwise have no spread. Both columns
    are null for a series shorter than ``min_weeks``.
    """
    series_window = Window.partitionBy(*keys)
    residual = F.col("_residual")
    polished = daily.repartition(*keys).withColumn(
        "_residual", F.col("observed").cast("double")
    )
    for axis in (F.weekday(date_col), week_start(date_col)) * iterations:
        polished = polished.withColumn(
            "_residual",
            residual - F.median(residual).over(Window.partitionBy(*keys, axis)),
        )
    has_history = F.count("*").over(series_window) >= 7 * min_weeks
    spread = F.zeroifnull(
        F.median(F.nullifzero(F.round(F.abs(residual), 4))).over(series_window)
    )
    fit = {"expected": F.col("observed") - residual, "spread": spread}
    return polished.select(
        *daily.columns,
        *(
            F.when(has_history, fit[name]).cast(_DECIMAL_TYPE).alias(name)
            for name in fit
        )
    )


def with_anomaly_status(daily: DataFrame, num_spreads: int) -> DataFrame:
    """Add the expected range (``expected`` plus or minus ``num_spreads`` spreads) and each day's ``status``.

    A ``silent`` day with a positive expected value is an outage. The range bounds are inclusive.
    """
    observed = F.col("observed")
    expected = F.col("expected")
    margin = F.col("spread") * num_spreads
    low = (expected - margin).cast(_DECIMAL_TYPE)
    high = (expected + margin).cast(_DECIMAL_TYPE)
    is_outage = F.col("silent") & (expected > 0)
    cases = [
        (low.isNull(), NO_HISTORY),
        (is_outage, OUTAGE),
        (observed > high, HIGH),
        (observed < low, LOW),
    ]
    return daily.withColumns(
        {"range_low": low, "range_high": high, "status": case_when(cases, OK)}
    )


def _trailing_median(value: Column, window: WindowSpec, num_rows: int) -> Column:
    """Return the median of the preceding ``num_rows`` values, or null if there are fewer."""
    values = F.sort_array(F.collect_list(value).over(window.rowsBetween(-num_rows, -1)))
    median = (
        F.get(values, (num_rows - 1) // 2) + F.get(values, num_rows // 2)
    ) * Decimal("0.5")
    return F.when(F.size(values) == num_rows, median).cast(_DECIMAL_TYPE)
