"""Incremental ingestion of a daily file feed."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.sources.feed import Feed
from clientela.sources.workspace import StagingArea
from clientela.streaming.sinks import process_available_batches


def ingest_feed(
    feed: Feed,
    load: Callable[[DataFrame, list[date]], object],
    checkpoint: str,
    files_per_batch: int = 1000,
) -> None:
    """Call ``load(df, days)`` for the files that have arrived since the checkpoint, in any order.

    Loads operate on complete days. If a micro-batch contains only some of a day's files, that day's remaining
    files are read as well; files for other days are not reread. ``load`` must be idempotent.
    """

    def load_complete_days(batch_df: DataFrame, _: int) -> None:
        with StagingArea(feed.spark) as staging:
            # Both sets are bounded by the number of files in a micro-batch.
            staged_df, metrics = staging.keep_and_measure(
                batch_df,
                days=F.collect_set("file_date"),
                files=F.collect_set("file_path"),
            )
            if metrics["days"]:
                remaining_df = feed.read(metrics["days"]).filter(
                    ~F.col("file_path").isin(metrics["files"])
                )
                load(
                    staging.keep(remaining_df).unionByName(staged_df),
                    sorted(metrics["days"]),
                )

    process_available_batches(
        feed.stream(files_per_batch), load_complete_days, checkpoint
    )
