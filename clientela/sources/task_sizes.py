"""Task sizing for high-cardinality aggregations, so that per-task memory does not grow with table size.

Spark sizes tasks by compressed bytes: up to 128 MB of input files or 64 MB of shuffle data. That is millions of ticket
lines, and a task that groups them by customer or ticket holds a hash map entry for nearly every line, multiplied by the
number of slices, levels or distinct counts. Smaller tasks use less memory and, unlike a repartition, still partially
aggregate a hot key before the shuffle.
"""

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from clientela.session import tuned
from clientela.sources.workspace import materialize

ROWS_PER_TASK = 400_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
}


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[bool]:
    """Size the tasks in the ``with`` block for aggregating ``rows``, and yield whether multiple tasks are needed.

    This counts ``rows``, so pass the DataFrame before any join. Session settings that give smaller tasks are kept.
    """
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    with (
        _override_task_sizing(rows.sparkSession, num_tasks)
        if num_tasks > 1
        else nullcontext()
    ):
        yield num_tasks > 1


def materialize_in_small_tasks(result: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``result``, an aggregation of ``rows``, under ``small_tasks``. It stays lazy if one task is enough."""
    with small_tasks(rows) as needs_multiple_tasks:
        return materialize(result) if needs_multiple_tasks else result


def _override_task_sizing(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    size_settings = {
        name: str(min(max_bytes, _parse_bytes(spark.conf.get(name))))
        for name, max_bytes in _PARTITION_BYTE_LIMITS.items()
    }
    return tuned(
        spark,
        {
            **size_settings,
            _SHUFFLE_PARTITIONS_KEY: str(
                max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            ),
        },
    )


def _parse_bytes(size: str) -> int:
    """Convert a size string such as ``64MB`` or ``16k`` to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
