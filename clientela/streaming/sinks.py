"""Streaming sinks that incrementally update warehouse tables.

Spark replays the last micro-batch after a failure, so every sink is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.functions.numbers import holds
from clientela.operators.merges import merge_partitions, upsert
from clientela.session import tuned
from clientela.sources.warehouse import Table
from clientela.sources.workspace import StagingArea


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch available since the checkpoint, blocking until all are processed."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_totals(
    totals_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    checkpoint: str,
    state_partitions: int = 8,
) -> None:
    """Upsert a streaming aggregate whose key cardinality is low enough for Spark's state store.

    Each micro-batch contains the full updated totals for the changed keys, so replaying it is safe. Rows are
    partially aggregated before reaching the state store, so few state partitions are needed at any input size.
    """
    with tuned(table.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        process_available_batches(
            totals_df,
            lambda batch_df, _: upsert(table, batch_df, keys),
            checkpoint,
            mode="update",
        )


def merge_batch_aggregates(
    table: Table,
    df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    **aggregates: Column
) -> None:
    """Merge a micro-batch into a table with one row per key, when key cardinality is too high for a state store.

    ``df`` has the table's columns, and ``aggregates`` define how rows with the same key are combined.
    ``keys`` must include the partition columns, so only the affected partitions are read. Each table row
    records the ID of the last batch merged into it, so replaying that batch leaves it unchanged. Batch IDs
    are specific to a checkpoint, so a table must only be written from a single checkpoint.
    """

    def merge_aggregates(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        already_merged_df = target_df.filter(holds(F.col("batch_id") == batch_id))
        unmerged_df = batch_df.join(already_merged_df, list(keys), "left_anti")
        return (
            target_df.unionByName(unmerged_df)
            .groupBy(*keys)
            .agg(*alias_columns(**aggregates, batch_id=F.max("batch_id")))
        )

    aggregated_df = df.groupBy(*keys).agg(
        *alias_columns(**aggregates, batch_id=F.lit(batch_id).cast("bigint"))
    )
    with StagingArea(table.spark) as staging:
        merge_partitions(table, staging.keep(aggregated_df), merge_aggregates)
