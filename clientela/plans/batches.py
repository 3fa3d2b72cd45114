"""Batching helpers for loading a backlog of daily deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from clientela.sources.control import collect_distinct_values

# Maximum number of dates to collect: 100 years of daily deliveries.
MAX_DAYS = 36_525


def delivery_dates(df: DataFrame, column: str) -> list[date]:
    """Return the source's distinct delivery dates in ascending order."""
    return collect_distinct_values(df, column, MAX_DAYS)


def split_backlog_and_latest(days: Sequence[date]) -> list[list[date]]:
    """Split ``days`` into a backlog batch (all but the last day) and a regular daily batch (the last day).

    Loads produce the same final state regardless of batching, so a backlog of any length takes
    a single pass over its rows instead of one job per day.
    """
    return [list(days[:-1]), list(days[-1:])] if len(days) > 1 else [list(days)]
