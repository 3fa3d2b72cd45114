"""Incremental loads: upserts, column updates and version history (SCD Type 2).

Each load is idempotent and rewrites only the partitions affected by the batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.joins import skew_join
from clientela.operators.rows import keep_latest
from clientela.sources.warehouse import Table, WriteResult
from clientela.sources.workspace import StagingArea

NEW = "NEW"
MODIFIED = "MODIFIED"
UNCHANGED = "UNCHANGED"

# Sentinel end date for the currently active version.
OPEN_END_DATE = date(2099, 12, 31)


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for a key, making the row to write ambiguous."""


@dataclass(frozen=True)
class LoadCounts:
    """Number of rows read and written by a load."""

    read: int
    written: int


def require_unique_keys(batch_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate_count = (
        batch_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .count()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"the batch has several rows for {duplicate_count} value(s) of {', '.join(keys)}"
        )


def merge_partitions(
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> WriteResult:
    """Overwrite the partitions present in the batch with ``merge_fn(existing_df, batch_df)``."""
    partitions = table.ensure(batch_df.schema).partitions_of(batch_df)
    return table.replace_partitions(
        merge_fn(table.read(partitions), batch_df), partitions
    )


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> WriteResult:
    """Update existing rows that match the batch on ``keys`` and insert the rest. Nulls overwrite existing values.

    Matched rows keep their existing ``insert_only`` columns, such as a first-seen date. An update can move
    a row to another partition, so the existing keys are scanned first unless ``keys`` includes all partition
    columns. Key matching is null-safe. A batch with duplicate keys is rejected before anything is written.
    """
    with StagingArea(table.spark) as staging:
        batch_df = staging.keep(batch_df)
        require_unique_keys(batch_df, keys)
        affected_df = batch_df.select(*table.partition_by)
        existing_df = table.ensure(batch_df.schema).read()
        if not set(table.partition_by) <= set(keys):
            matched_df = skew_join(
                existing_df, batch_df.select(*keys), keys, "left_semi", nulls_match=True
            )
            affected_df = affected_df.union(matched_df.select(*table.partition_by))
        partitions = table.partitions_of(affected_df)
        return table.replace_partitions(
            _upsert_rows(table.read(partitions), batch_df, keys, insert_only),
            partitions,
        )


def _upsert_rows(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str],
) -> DataFrame:
    unmatched_df = skew_join(
        existing_df, batch_df.select(*keys), keys, "left_anti", nulls_match=True
    )
    if insert_only:
        matched_df = skew_join(
            existing_df.select(*keys, *insert_only),
            batch_df.select(*keys),
            keys,
            "left_semi",
            nulls_match=True,
        )
        batch_df = _apply_updates(
            batch_df, keep_latest(matched_df, keys, insert_only), keys
        )
    return unmatched_df.unionByName(batch_df, allowMissingColumns=True)


def _apply_updates(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite columns of ``df`` with the non-key columns of ``updates_df`` where the keys match."""
    update_cols = [column for column in updates_df.columns if column not in keys]
    update = F.col("_update")
    joined_df = skew_join(
        df,
        updates_df.select(*keys, F.struct(*update_cols).alias("_update")),
        keys,
        nulls_match=True,
    )
    update_exprs = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).drop("_update")


def update_columns(
    table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> WriteResult:
    """Update matching rows with the non-key columns of ``updates_df``. Nulls overwrite existing values.

    No rows are inserted or deleted. ``keys`` must include the table's partition columns.
    """
    if not set(table.partition_by) <= set(keys):
        raise ValueError(f"the key must include the partition columns of {table.name}")
    with StagingArea(table.spark) as staging:
        updates_df = staging.keep(updates_df)
        require_unique_keys(updates_df, keys)
        return merge_partitions(
            table,
            updates_df,
            lambda existing_df, batch_df: _apply_updates(existing_df, batch_df, keys),
        )


def detect_changes(
    snapshots_df: DataFrame,
    master_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Classify snapshot rows as ``NEW``, ``MODIFIED`` or ``UNCHANGED`` in ``change_type``.

    Both DataFrames must have the keys, the tracked columns and ``start_date``. A batch may span several days:
    a key's first row is compared with its latest stored version, and each later row with the previous one.
    The comparison is per column and null-safe. Rows no newer than the stored version are ``UNCHANGED``.
    """
    latest_df = keep_latest(
        master_df.select(*keys, "start_date", *tracked_cols), keys, ["start_date"]
    )
    latest_df = latest_df.select(
        *keys,
        F.col("start_date").alias("_since"),
        F.struct(*tracked_cols).alias("_stored"),
    )
    # After deduplication a key has one row per day, so its window is bounded by the number of days in the batch.
    joined_df = (
        snapshots_df.select(*keys, "start_date", *tracked_cols)
        .distinct()
        .join(latest_df, list(keys), "left")
    )

    already_applied = F.col("start_date") <= F.col("_since")
    state = F.when(already_applied, F.col("_stored")).otherwise(F.struct(*tracked_cols))
    prev_state = F.coalesce(
        F.lag(state).over(Window.partitionBy(*keys).orderBy("start_date")), "_stored"
    )
    change_type = (
        F.when(prev_state.isNull(), NEW)
        .when(prev_state == state, UNCHANGED)
        .otherwise(MODIFIED)
    )
    return joined_df.select(
        *keys, "start_date", change_type.alias("change_type"), *tracked_cols
    )


def append_versions(
    master_table: Table,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> LoadCounts:
    """Append new and modified snapshot rows to the master table. Existing rows are never rewritten."""
    template_df = snapshots_df.select(
        *keys, "start_date", F.lit(NEW).alias("change_type"), *tracked_cols
    )
    changes_df = detect_changes(
        snapshots_df, master_table.ensure(template_df.schema).read(), keys, tracked_cols
    )
    write_result = master_table.append(
        changes_df.filter(F.col("change_type") != UNCHANGED)
    )
    return LoadCounts(read=snapshots_df.count(), written=write_result.rows)


def with_validity_period(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``end_date`` (the next version's ``start_date``) and ``flag_active`` (true for the latest version)."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    return versions_df.withColumns(
        {
            "end_date": F.coalesce(next_start, F.lit(OPEN_END_DATE)),
            "flag_active": next_start.isNull(),
        }
    )
