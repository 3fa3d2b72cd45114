"""Date arithmetic. Months are represented by their first day, and periods include both endpoints."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.functions import ColumnOrName, as_column
from clientela.functions.labels import bucketize

ONE_DAY = timedelta(days=1)

# Start hour of each day part: night, morning, afternoon and night again.
DAY_PARTS = {0: "noche", 6: "mañana", 12: "tarde", 19: "noche"}


def require_month_start(month: date) -> date:
    """Validate and return a month start date. Any other day would silently match no monthly snapshot."""
    if month.day != 1:
        raise ValueError(f"a month is given as its first day, not as {month}")
    return month


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return shift_month(day, 1) - ONE_DAY


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def trailing(cls, month: date, months: int = 12) -> Self:
        """Create a period of ``months`` full calendar months, ending with ``month``."""
        return cls(
            shift_month(require_month_start(month), 1 - months), month_end(month)
        )

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.start + offset * ONE_DAY
            for offset in range((self.end - self.start).days + 1)
        ]

    def months(self) -> list[date]:
        """Return every month that overlaps the period, in ascending order."""
        return sorted({day.replace(day=1) for day in self.days()})

    def contains(self, day: ColumnOrName) -> Column:
        """Return a simple range predicate that Spark can push down to prune partitions and row groups."""
        return as_column(day).between(self.start, self.end)


def in_or_after_month(since: date | None, day: ColumnOrName) -> Column:
    """Check whether the date is in or after the month of ``since``; always true if ``since`` is None."""
    return F.lit(True) if since is None else as_column(day) >= since.replace(day=1)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count calendar months between two dates, ignoring the day of month: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def last_closed_month(day: ColumnOrName) -> Column:
    """Return the latest calendar month that ends on or before the date."""
    return F.add_months(month_start(F.date_add(day, 1)), -1)


def day_part(timestamp: ColumnOrName) -> Column:
    """Bucket a timestamp into morning, afternoon or night; null if the timestamp is null."""
    return bucketize(F.hour(timestamp), DAY_PARTS)
