"""Tables of mergeable monthly summaries, and the trailing windows computed from them."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.functions.dates import Period, in_or_after_month
from clientela.operators.sketches import CUBE_SETTINGS
from clientela.plans.inputs import Inputs
from clientela.session import tuned
from clientela.sources.control import literal_table
from clientela.sources.warehouse import Table

WINDOW_LENGTHS = (1, 3, 12)

WINDOW_KEYS = ["month_start", "window_months"]


def load_monthly_summaries(
    table: Table,
    inputs: Inputs,
    summarize: Callable[[DataFrame], DataFrame],
    since: date | None,
) -> DataFrame:
    """Return the stored output of ``summarize(lines)``, with ``month_start`` renamed to ``source_month``.

    Lines are read only to build a missing table, or to refresh it from the month of ``since`` onward. A refreshed month
    that no longer has any lines is cleared.
    """
    with tuned(table.spark, CUBE_SETTINGS):
        if not table.exists():
            table.replace(summarize(inputs.lines()))
        elif since:
            table.replace_months(
                summarize(
                    inputs.lines().filter(in_or_after_month(since, "transaction_date"))
                ),
                since,
            )
    return table.read().withColumnRenamed("month_start", "source_month")


def window_months(
    spark: SparkSession, end_period: Period, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per ``source_month`` of each trailing window that ends in ``end_period``.

    A window is identified by its last month, ``month_start``, and its length, ``window_months``.
    """
    rows = [
        (end_month, length, source_month)
        for end_month in end_period.months()
        for length in set(lengths)
        for source_month in Period.trailing(end_month, length).months()
    ]
    return literal_table(
        spark, rows, "month_start date, window_months int, source_month date"
    )
