"""The shared working directory for intermediate job results.

Results reused by several steps or iterations are materialized there as Parquet. Unlike caching, this
survives executor loss, truncates the lineage and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clientela.functions import alias_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clientela-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, or in the job's directory when inside ``job_folder``."""
    return (
        f"{_job_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so a lazy result can reuse it without recomputation."""
    return _write_and_read(df, make_unique_path(df.sparkSession, "result"))


class StagingArea:
    """Temporary storage for intermediate results, deleted when the ``with`` block exits, even on error.

    Each instance uses its own unique directory and never deletes anything outside it.
    """

    def __init__(self, spark: SparkSession, prefix: str = "staging") -> None:
        self._spark = spark
        self.folder = make_unique_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self.folder)
        file_system.delete(hadoop_path, True)

    def keep(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Materialize ``df`` with the given Parquet write ``options``. The result is valid until the block exits."""
        return _write_and_read(
            df, f"{self.folder}/{uuid.uuid4().hex}", partition_by, options
        )

    def keep_and_measure(
        self, df: DataFrame, partition_by: Sequence[str] = (), **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` like ``keep`` and also return global aggregates computed in the same pass."""
        observation = Observation()
        return (
            self.keep(
                df.observe(observation, *alias_columns(**aggregates)), partition_by
            ),
            observation.get,
        )


@contextmanager
def job_folder(spark: SparkSession) -> Iterator[str]:
    """Redirect files that jobs write to the shared directory into a temporary directory, deleted on exit.

    This covers trial databases and the intermediate results backing returned DataFrames, which may contain personal
    data. Write or collect results before leaving the block.
    """
    with StagingArea(spark, "job") as staging:
        token = _job_folder.set(staging.folder)
        try:
            yield staging.folder
        finally:
            _job_folder.reset(token)


def _write_and_read(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    df.write.options(**(options or {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df
