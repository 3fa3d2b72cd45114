"""Staging helpers for operators that shuffle as much data as the whole corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clientela.session import tuned
from clientela.sources.workspace import StagingArea

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3500k"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_GROUPS_PER_TASK = 4


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes for the rest of the session.

    The default limit is 64 MB, and each task holds several copies of a batch off-heap.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def lean_staging(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a ``StagingArea`` with the session tuned for low disk and memory usage.

    Spark deletes each step's shuffle files as soon as its result is materialized, and uses small Arrow batches.
    """
    with tuned(spark, _SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF), StagingArea(
        spark
    ) as staging:
        yield staging


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group ``df`` by ``key`` with a few groups per partition, assuming about ``num_groups`` evenly sized groups."""
    num_partitions = max(
        min(num_groups, get_shuffle_partitions(df.sparkSession)),
        num_groups // _GROUPS_PER_TASK + 1,
    )
    return df.repartition(num_partitions, key).groupBy(key)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are not shuffled and cannot collide with internal ones."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
