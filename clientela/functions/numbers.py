"""Column expressions for money, ratios and flags. Monetary sums are exact, and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(as_column(amount).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return (as_column(amount).cast(MONEY_TYPE) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a monetary amount."""
    return (cents * Decimal("0.01")).cast(MONEY_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Compute the exact sum of ``amount`` over the rows matching ``where``; null if no rows match.

    The aggregation uses integer cents. Spark stores a decimal sum as a big integer, which is several times slower to
    update and larger to shuffle.
    """
    cents = to_cents(amount)
    return from_cents(F.sum(cents if where is None else F.when(where, cents)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return safe_divide(as_column(numerator) * 100, denominator)


def rounded_percent(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total_count``, rounded half up to two places in decimal arithmetic."""
    count, total_count = (
        as_column(value).cast("decimal(18,0)") for value in (count, total_count)
    )
    return F.try_divide(count * 100, total_count).cast("decimal(5,2)")


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null if either is null."""
    return percent(as_column(current) - as_column(previous), previous)


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, otherwise 0; never null."""
    return holds(condition).cast("int")
