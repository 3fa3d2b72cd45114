"""Point-in-time customer features as of a cutoff date, with the outcome observed after it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.dates import ONE_DAY, Period, month_end, shift_month

YEAR_DAYS = 365
LOOKBACK_DAYS = (30, 90, 180, YEAR_DAYS)

HISTORY_FEATURES = (
    "recency",
    "tenure",
    "spend",
    *(f"days_{lookback}" for lookback in LOOKBACK_DAYS),
)


def training_cutoffs(
    score_date: date, horizon_days: int, num_cutoffs: int
) -> list[date]:
    """Return the last ``num_cutoffs`` month ends whose outcome is fully observed by ``score_date``."""
    latest_cutoff = score_date - horizon_days * ONE_DAY
    return [
        month_end(shift_month(latest_cutoff + ONE_DAY, -offset))
        for offset in range(1, num_cutoffs + 1)
    ]


def build_history_features(
    purchases: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_col: str,
    cutoffs: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """Compute ``HISTORY_FEATURES`` over the trailing year, plus ``days_to_next``, per key and ``cutoff``.

    ``recency`` and ``tenure`` are the days since that year's last and first purchase, or null if there are none.
    ``days_<n>`` counts the days with a purchase in the last n days. Only ``days_to_next`` uses data after the
    cutoff; it is null if there is no purchase within the horizon.
    """
    period = Period(
        min(cutoffs) - (YEAR_DAYS - 1) * ONE_DAY, max(cutoffs) + horizon_days * ONE_DAY
    )
    daily = (
        purchases.filter(period.contains(date_col))
        .groupBy(*keys, date_col)
        .agg(F.sum(amount_col).alias("amount"))
    )
    by_cutoff = daily.withColumn("cutoff", F.explode(F.lit(list(cutoffs)))).withColumn(
        "age", F.datediff("cutoff", date_col)
    )

    age = F.col("age")
    is_history = age >= 0
    features = alias_columns(
        recency=F.min(F.when(is_history, age)),
        tenure=F.max(F.when(is_history, age)),
        spend=F.zeroifnull(F.sum(F.when(is_history, F.col("amount")))).cast("double"),
        **{
            f"days_{lookback}": F.count_if(is_history & (age < lookback))
            for lookback in LOOKBACK_DAYS
        },
        days_to_next=F.min(F.when(~is_history, -age)),
    )
    return (
        by_cutoff.filter(age.between(-horizon_days, YEAR_DAYS - 1))
        .groupBy(*keys, "cutoff")
        .agg(*features)
    )
