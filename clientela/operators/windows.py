"""Customer metrics over trailing windows of whole calendar months."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.business import LOOKBACK_MONTHS
from clientela.functions import alias_columns
from clientela.functions.dates import Period, month_start, calendar_months_between
from clientela.functions.numbers import (
    to_flag,
    from_cents,
    safe_divide,
    to_cents,
    total,
)

# Default value of each metric for a customer with no purchases: 0 for totals, null for statistics.
METRIC_DEFAULTS = {
    "amount": 0,
    "tickets": 0,
    "active_days": 0,
    "monthly_avg": 0,
    "bought": 0,
    "avg_ticket": None,
    "min_ticket": None,
    "max_ticket": None,
    "recency": None,
}

# Usable bits in a 64-bit integer, excluding the sign bit.
_DAYS_PER_WORD = 63

# Takes an in-window predicate and the window length, and returns the named aggregates for that window.
Measures = Callable[[Column, int], Mapping[str, Column]]

# Column metadata key that stores the layout of the features packed in the column.
_LAYOUT_METADATA_KEY = "packed_features"


@dataclass(frozen=True)
class TrailingWindows:
    """Trailing windows of the given ``lengths`` in months, all ending with ``month``."""

    month: date
    lengths: tuple[int, ...] = LOOKBACK_MONTHS

    @property
    def widest(self) -> Period:
        """The longest window, which contains all the others."""
        return Period.trailing(self.month, max(self.lengths))

    def days_by_length(self) -> dict[int, int]:
        """Return the number of days in each window, keyed by its length in months."""
        return {
            length: len(Period.trailing(self.month, length).days())
            for length in self.lengths
        }


@dataclass(frozen=True)
class SpendColumns:
    """Names of the date, ticket ID (null if unknown) and amount columns in a purchases table."""

    day: str
    ticket: str
    amount: str


def aggregate_per_window(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    windows: TrailingWindows,
    measures: Measures,
) -> DataFrame:
    """Compute the measures for each key and non-empty ``window_months`` in a single aggregation."""
    window_structs = []
    for length in windows.lengths:
        in_window = F.col(date_col) >= Period.trailing(windows.month, length).start
        window_structs.append(
            _window_struct(length, F.bool_or(in_window), measures(in_window, length))
        )
    recent_df = df.filter(windows.widest.contains(date_col))
    return _explode_windows(
        recent_df.groupBy(*keys).agg(F.array(*window_structs).alias("_windows")), keys
    )


def _window_struct(
    length: int, has_rows: Column, measures: Mapping[str, Column]
) -> Column:
    return F.struct(
        *alias_columns(window_months=F.lit(length), _has_rows=has_rows, **measures)
    )


def _explode_windows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.inline("_windows")).filter("_has_rows").drop("_has_rows")


def last_seen(
    df: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and distinct value of each column in ``value_cols``, with its ``last_day``.

    The other value columns are null in each row. Trailing windows share an end date, so a value occurs in a window
    if and only if its last day does. Distinct counts for any number of windows reduce to plain counts of these rows.
    """
    grouping_sets = [[*keys, value_col] for value_col in value_cols]
    return df.groupingSets(grouping_sets, *keys, *value_cols).agg(
        F.max(date_col).alias("last_day")
    )


def window_spend_metrics(
    df: DataFrame,
    keys: Sequence[str],
    spend: SpendColumns,
    windows: TrailingWindows,
    metrics: Sequence[str] = tuple(METRIC_DEFAULTS),
) -> DataFrame:
    """Compute the spend metrics for each key and ``window_months`` with purchases.

    ``avg_ticket`` is the amount per ticket and ``monthly_avg`` the amount per month. ``recency`` is the number
    of days from the last purchase to the end of the window. A window only includes lines dated within it.
    """
    return _explode_windows(
        _aggregate_spend_windows(
            _encode_purchases(df, spend, windows), keys, windows, metrics
        ),
        keys,
    )


def _encode_purchases(
    df: DataFrame, spend: SpendColumns, windows: TrailingWindows
) -> DataFrame:
    """Filter purchases to the widest window and add ``_ticket``, ``_cents`` and ``_age`` (days to the window end)."""
    columns = {
        "_ticket": F.col(spend.ticket),
        "_cents": F.zeroifnull(to_cents(spend.amount)),
        "_age": F.datediff(F.lit(windows.widest.end), spend.day),
    }
    return df.filter(windows.widest.contains(spend.day)).withColumns(columns)


def _aggregate_spend_windows(
    purchases: DataFrame,
    keys: Sequence[str],
    windows: TrailingWindows,
    metrics: Sequence[str],
) -> DataFrame:
    """Return one row per key, with the metrics for all windows in the ``_windows`` array.

    A distinct count per window would duplicate every row once per window. Instead, purchases are pre-aggregated
    to tickets so that a plain count is enough, and active days are tracked in bitmaps with one bit per day.
    """
    age = F.col("_age")
    window_days = windows.days_by_length()
    word_index = F.floor(age / _DAYS_PER_WORD)
    day_bit = F.expr(f"shiftleft(1L, _age % {_DAYS_PER_WORD})")
    word_indices = range(math.ceil(max(window_days.values()) / _DAYS_PER_WORD))
    tickets = purchases.groupBy(*keys, "_ticket").agg(
        F.min(age).alias("_age"),
        *(
            F.sum(F.when(age < days, F.col("_cents"))).alias(f"_cents_{length}")
            for length, days in window_days.items()
        ),
        *(
            F.bit_or(F.when(word_index == i, day_bit).otherwise(0)).alias(f"_days_{i}")
            for i in word_indices
        ),
    )
    window_structs = []
    for length, days in window_days.items():
        aggregates = _ticket_metric_aggregates(length, days)
        window_structs.append(
            _window_struct(
                length,
                F.min(age) < days,
                {metric: aggregates[metric] for metric in metrics},
            )
        )
    return tickets.groupBy(*keys).agg(F.array(*window_structs).alias("_windows"))


def _ticket_metric_aggregates(length: int, days: int) -> dict[str, Column]:
    """Build one window's metrics as aggregates over tickets. Lines with no ticket ID add only spend and days."""
    active_days = 0
    for word_index, day_offset in enumerate(range(0, days, _DAYS_PER_WORD)):
        window_mask = 2 ** min(days - day_offset, _DAYS_PER_WORD) - 1
        active_days += F.bit_count(
            F.bit_or(f"_days_{word_index}").bitwiseAND(window_mask)
        )

    cents = F.zeroifnull(F.sum(f"_cents_{length}"))
    ticket_cents = F.when(F.isnotnull("_ticket"), F.col(f"_cents_{length}"))
    return {
        "amount": from_cents(cents),
        "tickets": F.count(ticket_cents),
        "active_days": active_days.cast("bigint"),
        "monthly_avg": cents / 100 / length,
        "bought": to_flag(cents > 0),
        "avg_ticket": safe_divide(cents / 100, F.count(ticket_cents)),
        "min_ticket": from_cents(F.min(ticket_cents)),
        "max_ticket": from_cents(F.max(ticket_cents)),
        "recency": F.when(F.min("_age") < days, F.min("_age")),
    }


def rolling_features(
    df: DataFrame,
    population: DataFrame,
    spend: SpendColumns,
    windows: TrailingWindows,
    member_of: Column,
    slices: Mapping[str, Sequence[str]],
    packed_as: str | None = None,
) -> DataFrame:
    """Build ``<slice>_<metric>_<n>m`` columns for every key in ``population``, including those with no purchases.

    ``population`` is a single column of distinct keys. ``slices`` maps each slice, such as a business, channel
    or category, to the metrics to compute, and ``member_of`` is the array of slices a row belongs to. Recency is
    the same in every window where it is defined, so it is only emitted for the widest.

    Each row is aggregated only under its own slices, and the result is pivoted to columns once per key at the end,
    so the cost per purchase is the same whether the table has fifty columns or five thousand.

    If ``packed_as`` is set, the features stay packed in a map column of that name, holding only the key's own slices.
    Call ``unpack_features`` to expand it after any joins, shuffles and sorts. A suffix appended to the packed
    column's name is also appended to the feature names.
    """
    (key,) = population.columns
    memberships = _encode_purchases(df, spend, windows).withColumn(
        "_slice", F.explode(F.array_distinct(member_of))
    )
    memberships = memberships.filter(F.col("_slice").isin(*slices))
    metrics = list(
        dict.fromkeys(
            metric for slice_metrics in slices.values() for metric in slice_metrics
        )
    )
    per_slice = _aggregate_spend_windows(memberships, [key, "_slice"], windows, metrics)
    # The map is bounded: each key has at most one entry per declared slice.
    slice_map = F.map_from_entries(F.collect_list(F.struct("_slice", "_windows")))
    packed_col = packed_as or "_slices"
    layout = json.dumps(
        [
            packed_col,
            list(windows.lengths),
            {name: list(slice_metrics) for name, slice_metrics in slices.items()},
        ]
    )
    packed_df = population.join(
        per_slice.groupBy(key).agg(
            slice_map.alias(packed_col, metadata={_LAYOUT_METADATA_KEY: layout})
        ),
        key,
        "left",
    )
    return packed_df if packed_as else unpack_features(packed_df)


def unpack_features(df: DataFrame) -> DataFrame:
    """Replace each column packed by ``rolling_features`` with its individual feature columns."""
    source_cols, output_exprs = [], []
    for field in df.schema:
        if _LAYOUT_METADATA_KEY not in field.metadata:
            source_cols.append(f"`{field.name}`")
            output_exprs.append(f"`{field.name}`")
            continue
        packed_as, lengths, slices = json.loads(field.metadata[_LAYOUT_METADATA_KEY])
        suffix = field.name.removeprefix(packed_as)
        for name, slice_metrics in slices.items():
            # Avoid bracket lookups, which Spark treats as cheap and inlines. It would search the map once per column
            # instead of once per slice, and compare all those lookups with each other during planning.
            slice_col = f"_slice_{len(source_cols)}"
            source_cols.append(
                F.try_element_at(field.name, F.lit(name)).alias(slice_col)
            )
            output_exprs += [
                _feature_sql(
                    slice_col,
                    metric,
                    window_index,
                    f"{name}_{metric}_{length}m{suffix}",
                )
                for metric in slice_metrics
                for window_index, length in enumerate(lengths)
                if metric != "recency" or length == max(lengths)
            ]
    return df.select(*source_cols).selectExpr(*output_exprs)


def _feature_sql(slice_col: str, metric: str, window_index: int, alias: str) -> str:
    """Build one feature's SQL expression. Spark handles thousands of these far faster than ``Column`` objects."""
    value = f"{slice_col}[{window_index}].{metric}"
    default = METRIC_DEFAULTS[metric]
    expr = value if default is None else f"coalesce({value}, {default})"
    return f"{expr} AS `{alias}`"


def trailing_sums(
    monthly_df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    months: Period,
    length: int,
) -> DataFrame:
    """Compute rolling ``length``-month sums ending in each of ``months``, from totals per key and ``month_start``."""
    last_month = F.add_months("month_start", length - 1)
    window_end_month = F.explode(
        F.sequence("month_start", last_month, F.expr("INTERVAL 1 MONTH"))
    )
    exploded_df = monthly_df.withColumn("month_start", window_end_month).filter(
        months.contains("month_start")
    )
    return exploded_df.groupBy(*keys, "month_start").agg(
        total(amount_col).alias(amount_col)
    )


def monthly_history(
    df: DataFrame,
    keys: Sequence[str],
    spend: SpendColumns,
    months: Period,
    lengths: Sequence[int] = LOOKBACK_MONTHS,
    **conditions: Column,
) -> DataFrame:
    """Compute trailing-window metrics for each of ``months``, for every key with purchases in the widest window.

    Each row has the month as ``process_date``, ``amount_<n>m``, ``tickets_<n>m``, ``recency_days``, and the month's
    ``<name>_amount_1m`` for each named entry in ``conditions``.

    All months are computed in a single pass. A ticket may have lines in several months and is counted only in the
    latest of them within the window, so distinct counts become sums and tickets are not duplicated for each month.
    """
    max_length = max(lengths)
    cents = F.zeroifnull(to_cents(spend.amount))
    amounts = {
        "_cents": cents,
        **{
            f"_{name}": F.when(condition, cents).otherwise(0)
            for name, condition in conditions.items()
        },
    }
    scan_period = Period(
        Period.trailing(months.start, max_length).start,
        Period.trailing(months.end, 1).end,
    )
    tickets = df.filter(scan_period.contains(spend.day)).groupBy(
        *keys, spend.ticket, month_start(spend.day).alias("_month")
    )
    tickets = tickets.agg(
        F.max(spend.day).alias("_last"),
        *(F.sum(value).alias(name) for name, value in amounts.items()),
    )
    next_month = F.lead("_month").over(
        Window.partitionBy(*keys, spend.ticket).orderBy("_month")
    )
    monthly_df = tickets.withColumn("_next", next_month).groupBy(
        *keys, "_month", "_next"
    )
    monthly_df = monthly_df.agg(
        *alias_columns(
            _last=F.max("_last"),
            _tickets=F.count(spend.ticket),
            **{name: F.sum(name) for name in amounts},
        )
    )
    window_end_month = F.explode(
        F.sequence(
            "_month", F.add_months("_month", max_length - 1), F.expr("INTERVAL 1 MONTH")
        )
    )
    exploded_df = monthly_df.withColumn("process_date", window_end_month).filter(
        months.contains("process_date")
    )

    def sum_in_window(length: int, value: Column) -> Column:
        return F.sum(
            F.when(
                calendar_months_between("process_date", "_month") < length, value
            ).otherwise(0)
        )

    deduped_ticket_count = F.when(F.col("_next") <= F.col("process_date"), 0).otherwise(
        F.col("_tickets")
    )
    return exploded_df.groupBy("process_date", *keys).agg(
        *(
            from_cents(sum_in_window(1, F.col(f"_{name}"))).alias(f"{name}_amount_1m")
            for name in conditions
        ),
        *(
            from_cents(sum_in_window(length, F.col("_cents"))).alias(
                f"amount_{length}m"
            )
            for length in lengths
        ),
        *(
            sum_in_window(length, deduped_ticket_count).alias(f"tickets_{length}m")
            for length in lengths
        ),
        F.datediff(F.last_day("process_date"), F.max("_last")).alias("recency_days"),
    )


def intent_flags(
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: Column,
    actions: Mapping[str, Column],
    lookback_days: Mapping[str, int],
) -> DataFrame:
    """Build ``<action>_<lookback>`` flags per key seen up to ``as_of``: 1 if the action occurred in that lookback."""
    past_events = events.withColumn("_age", F.datediff(as_of, date_col)).filter(
        F.col("_age") >= 0
    )
    flags = {
        f"{action}_{lookback}": to_flag(F.min(F.when(condition, F.col("_age"))) < days)
        for action, condition in actions.items()
        for lookback, days in lookback_days.items()
    }
    return past_events.groupBy(*keys).agg(*alias_columns(**flags))
