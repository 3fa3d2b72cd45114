"""Row-level operators: deduplication, filtering, ID assignment and audit columns."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.sources.tables import parse_column_names

AUDIT_FIELDS = "record_source string, load_date timestamp, creation_user string"
AUDIT_COLUMNS = parse_column_names(AUDIT_FIELDS)

# The dashboard filter option that selects all values.
ALL_VALUES = "Todos"

Selections = Mapping[str, Sequence[object] | None]

_NUMBERING_BUCKETS = 4096


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order. ``aggregates`` are
    computed over all rows of a key. Partial aggregation emits one row per key from each task, even for hot keys.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"),
        *alias_columns(**aggregates)
    )
    return latest.select(*keys, "_row.*", *aggregates).select(*df.columns, *aggregates)


def assign_unique_id(key: str, group_by: Sequence[str] = ()) -> Column:
    """Return an integer ID that is unique within each group. Requires one row per ``key`` and group.

    Keys are numbered within hash buckets whose ID sequences interleave. This avoids sorting a whole
    group and produces the same IDs if a task is retried.
    """
    bucket = F.pmod(F.xxhash64(key), _NUMBERING_BUCKETS)
    position = (
        F.row_number()
        .over(Window.partitionBy(*group_by, bucket).orderBy(key))
        .cast("bigint")
        - 1
    )
    return position * _NUMBERING_BUCKETS + bucket


def latest_snapshot(df: DataFrame, date_col: str = "process_date") -> DataFrame:
    """Return the rows with the latest date. If ``date_col`` is a partition column, Spark prunes other partitions."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def filter_same_day_events(
    df: DataFrame, event_date_col: str, snapshot_date_col: str
) -> DataFrame:
    """Deduplicate overlapping daily snapshots by keeping rows whose event date equals the snapshot date."""
    return df.filter(F.col(event_date_col) == F.col(snapshot_date_col))


def apply_facet_filters(df: DataFrame, selections: Selections | None) -> DataFrame:
    """Apply every multi-select filter, skipping selections that are None, empty or contain "Todos"."""
    for column, values in (selections or {}).items():
        if values and ALL_VALUES not in values:
            df = df.filter(F.col(column).isin(*values))
    return df


def with_audit_columns(
    df: DataFrame,
    source: str,
    loaded_at: datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Add the source, load time and user audit columns, defaulting to the current time and session user."""
    audit_values = (
        F.lit(source),
        F.lit(loaded_at) if loaded_at else F.current_timestamp(),
        F.lit(user) if user else F.session_user(),
    )
    return df.withColumns(dict(zip(AUDIT_COLUMNS, audit_values, strict=True)))


def with_suffix(df: DataFrame, suffix: str, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Append a suffix to every non-key column, so that two periods can be joined without name collisions."""
    return df.toDF(
        *(column if column in keys else column + suffix for column in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
