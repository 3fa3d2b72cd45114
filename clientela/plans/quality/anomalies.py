"""Detect daily sales anomalies against a baseline with weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import FIRST_MONTH, RUN_DATE
from clientela.functions import alias_columns
from clientela.functions.dates import ONE_DAY, Period
from clientela.functions.numbers import coalesce_zero, total
from clientela.operators.anomalies import (
    fill_missing_days,
    with_median_polish_baseline,
    with_anomaly_status,
    with_trailing_baseline,
)
from clientela.plans.inputs import Inputs

MEASURES = ("amount", "tickets")

_RESULT_COLUMNS = (
    "sales_date",
    "measure",
    "observed",
    "expected",
    "spread",
    "range_low",
    "range_high",
    "status",
)


def _build_daily_series(inputs: Inputs, keys: list[str], period: Period) -> DataFrame:
    """Build a zero-filled daily series of ``observed`` net amount and ticket count for every key that ever had lines."""
    daily = inputs.lines(period).groupBy(
        *keys, F.col("transaction_date").alias("sales_date")
    )
    daily = daily.agg(
        *alias_columns(amount=total("net"), tickets=F.count_distinct("transaction_id"))
    )
    series = fill_missing_days(
        daily, inputs.lines().select(*keys).distinct(), "sales_date", period
    )
    measure_cols = [coalesce_zero(measure).alias(measure) for measure in MEASURES]
    return series.unpivot(
        [*keys, "sales_date", "silent"], measure_cols, "measure", "observed"
    )


def daily_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_MONTH,
    end: date = RUN_DATE - ONE_DAY,
    weeks: int = 8,
    spreads: int = 5,
) -> DataFrame:
    """Compare each company's daily sales and tickets with a trailing baseline, and flag spikes, drops and outages.

    The baseline uses only earlier days, so a day's status is final once it is loaded. The first ``2 * weeks`` weeks from
    ``start`` have no expected range. Duplicate lines and returns are included.
    """
    series = _build_daily_series(
        Inputs(spark, data_dir), ["company_id"], Period(start, end)
    )
    series = with_trailing_baseline(
        series, ["company_id", "measure"], "sales_date", weeks
    )
    return with_anomaly_status(series, spreads).select("company_id", *_RESULT_COLUMNS)


def sales_history_audit(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_MONTH,
    end: date = RUN_DATE - ONE_DAY,
    spreads: int = 8,
) -> DataFrame:
    """Flag anomalous days in the full sales history of each company and channel, for example after a backfill.

    A day's baseline comes from its own week and its weekday, so the first weeks are checked too, and neither growth nor
    seasonal peaks are flagged. An anomaly lasting most of a week is therefore missed; ``daily_sales_anomalies`` detects it.
    """
    keys = ["company_id", "channel_class"]
    series = _build_daily_series(Inputs(spark, data_dir), keys, Period(start, end))
    return with_anomaly_status(
        with_median_polish_baseline(series, [*keys, "measure"], "sales_date"), spreads
    ).select(*keys, *_RESULT_COLUMNS)
