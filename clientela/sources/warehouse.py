"""Parquet tables in the Spark catalog and their write operations.

Every change is a standard Spark write or DDL statement. In-place updates use dynamic partition overwrite and a full
refresh renames a new table, so both stage the new files and swap them in only after the job succeeds.
Each table assumes a single writer. All operations except ``append`` are idempotent and safe to retry after a failure.
"""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import and_, or_
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clientela.session import tuned
from clientela.sources.control import collect_bounded
from clientela.sources.workspace import make_unique_path

# A write that touches more partitions than this indicates a wrong partition column.
MAX_PARTITIONS = 100_000

# By default Spark coalesces a small write into one task, which then writes each partition's file sequentially.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# By default Spark launches a job to list files for more than 32 partitions, which is slower than listing on the driver.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKETS_PROPERTY = "customer_buckets"

Partition = tuple

# A projection that preserves the rows and their order.
SchemaWidener = Callable[[DataFrame], DataFrame]


class EmptyRefreshError(RuntimeError):
    """Raised when an empty refresh would replace a non-empty table, which suggests missing source data."""


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the values of each partition that received rows."""

    rows: int
    partitions: frozenset[Partition]


@dataclass(frozen=True)
class Table:
    """A catalog table and its physical layout. The table is created on first write.

    Files are sorted by ``cluster_by``. If ``buckets`` is set, each partition is also hash-bucketed on those columns
    into that many files, so Spark can aggregate and join on them without a shuffle.
    """

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    buckets: int = 0

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, schema: StructType) -> Self:
        """Create the table if it does not exist. An existing table is left unchanged."""
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        columns = _format_columns_ddl(schema.fields)
        keys = ", ".join(self.cluster_by)
        bucketing = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {partitioning} {bucketing}"
        )
        return self

    def add_columns(self, schema: StructType) -> list[str]:
        """Add missing columns and return their names. No files are rewritten, so they are null in existing rows."""
        existing_columns = set(self.read().columns)
        missing_fields = [
            field for field in schema.fields if field.name not in existing_columns
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_format_columns_ddl(missing_fields)})"
            )
        return [field.name for field in missing_fields]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, including other sessions' writes, optionally pruned to ``partitions``."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self._within(partitions))

    def holds(self, partition: Partition) -> bool:
        """Return whether the table exists and has rows in the given partition."""
        return self.exists() and not self.read([partition]).isEmpty()

    def partitions_of(self, df: DataFrame) -> frozenset[Partition]:
        """Return the distinct partition values in ``df``."""
        self._require_partitions()
        partitions_df = df.select(*self.partition_by).distinct()
        return frozenset(
            map(
                tuple,
                collect_bounded(
                    partitions_df, MAX_PARTITIONS, f"partitions of {self.name}"
                ),
            )
        )

    def stored_partitions(self) -> list[Partition]:
        """Return the partitions registered in the catalog, with their values as strings."""
        paths_df = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}")
            if self.exists()
            else self.spark.range(0)
        )
        return [
            _parse_partition_path(row[0])
            for row in collect_bounded(
                paths_df, MAX_PARTITIONS, f"partitions of {self.name}"
            )
        ]

    def versions(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, str]:
        """Return a digest of the file names in each partition that has files, keyed by its values as strings.

        Every write generates new file names, so the digest changes whenever the data may have, regardless of writer.
        No files are opened. If ``partitions`` is given, only those directories are listed.
        """
        self._require_partitions()
        with tuned(self.spark, _DRIVER_LISTING_CONF):
            files = self.read(partitions).inputFiles()
        digests = defaultdict(hashlib.sha256)
        for file in sorted(files):
            *partition_dirs, file_name = unquote(file).split("/")[
                -len(self.partition_by) - 1 :
            ]
            digests[_parse_partition_path("/".join(partition_dirs))].update(
                file_name.encode()
            )
        return {
            partition: digest.hexdigest()[:32] for partition, digest in digests.items()
        }

    def append(self, df: DataFrame) -> WriteResult:
        """Append ``df`` to the table. Table columns missing from ``df`` are filled with null."""
        return self.ensure(df.schema)._insert(df, overwrite=False)

    def replace(
        self, df: DataFrame, may_empty: bool = True, widen: SchemaWidener | None = None
    ) -> WriteResult:
        """Overwrite the table's data and schema with ``df``, which may read from this table.

        Rows are written to ``<name>_standby``, and the two tables swap names only after the write completes. A failure
        leaves the existing data intact; on success it is retained in the standby table until the next refresh.
        If ``may_empty`` is false, replacing a non-empty table with no rows raises ``EmptyRefreshError``.

        ``widen`` expands the rows to the table schema after they have been shuffled and sorted in a compact form.
        """
        if not self.exists():
            return self._save_as(df, self.name, widen)
        standby_name = f"{self.name}_standby"
        temp_name = f"{self.name}_{uuid.uuid4().hex}"
        result = self._save_as(df, standby_name, widen)
        if not (result.rows or may_empty or self.read().isEmpty()):
            raise EmptyRefreshError(
                f"the refresh of {self.name} has no rows; the stored ones were kept"
            )
        self._rename(self.name, temp_name)
        try:
            self._rename(standby_name, self.name)
        finally:
            self._rename(temp_name, standby_name if self.exists() else self.name)
        return result

    def replace_partitions(
        self, df: DataFrame, scope: Collection[Partition] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and drop those in ``scope`` that receive no rows.

        ``df`` may read from this table. All other partitions are left unchanged.
        """
        self._require_partitions()
        self.ensure(df.schema)._confine_overwrites()
        result = self._insert(df, overwrite=True, partitions=len(scope))
        self.empty_partitions(
            set(map(as_text, scope)) - set(map(as_text, result.partitions))
        )
        return result

    def replace_months(self, df: DataFrame, since: date | None = None) -> WriteResult:
        """Overwrite monthly partitions with ``df`` from the month of ``since`` onward, or all months by default.

        Existing partitions in that range that have no rows in ``df`` are dropped.
        """
        start_month = str(since.replace(day=1)) if since else ""
        return self.replace_partitions(
            df,
            [
                part
                for part in self.stored_partitions()
                if (part[0] or "") >= start_month
            ],
        )

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions if they exist."""
        if partitions:
            clauses = ", ".join(map(self._partition_clause, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _save_as(
        self, df: DataFrame, name: str, widen: SchemaWidener | None
    ) -> WriteResult:
        def save(writer: DataFrameWriter) -> None:
            if self.buckets:
                writer = writer.bucketBy(self.buckets, *self.cluster_by).sortBy(
                    *self.cluster_by
                )
            writer.saveAsTable(
                name, "parquet", "overwrite", list(self.partition_by) or None
            )

        return self._write(df, save, widen=widen)

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")
        if self._describe(new_name).get("partition_columns"):
            # Spark's built-in catalog moves a renamed table's files but can leave its partition metadata stale.
            self.spark.sql(f"REPAIR TABLE {new_name} SYNC PARTITIONS")

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def _confine_overwrites(self) -> None:
        """Validate the partition columns and enable dynamic partition overwrite, even if created externally."""
        metadata = self._describe(self.name)
        partition_cols = tuple(metadata.get("partition_columns", ()))
        if partition_cols != self.partition_by:
            raise ValueError(
                f"{self.name} is partitioned by {partition_cols}, not by {self.partition_by}"
            )
        if (
            metadata.get("storage_properties", {}).get("partitionOverwriteMode")
            != "dynamic"
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )

    def _insert(
        self, df: DataFrame, overwrite: bool, partitions: int = 1
    ) -> WriteResult:
        schema = self.read().schema
        unknown_columns = set(df.columns) - set(schema.names)
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return self._write(
            df.to(schema),
            lambda writer: writer.insertInto(self.name, overwrite),
            partitions,
        )

    def _write(
        self,
        df: DataFrame,
        save: Callable[[DataFrameWriter], None],
        partitions: int = 1,
        widen: SchemaWidener | None = None,
    ) -> WriteResult:
        """Repartition and sort ``df`` to match the table layout, then write it and collect write metrics.

        A rebalance coalesces small partitions into few files and, unlike a repartition, splits a large one
        across tasks according to its size. Each bucket is written by a single task to produce one sorted file.
        When multiple ``partitions`` are expected, their files for the same bucket are spread across tasks.
        """
        observation = Observation()
        metrics = [F.count("*").alias("rows")]
        if self.partition_by:
            partition_values = F.collect_set(F.struct(*self.partition_by))
            metrics.append(
                F.slice(partition_values, 1, MAX_PARTITIONS + 1).alias("partitions")
            )
        if self.buckets and partitions > 1:
            bucket = F.pmod(F.hash(*self.cluster_by), self.buckets)
            df = df.repartition(self.buckets * partitions, *self.partition_by, bucket)
        elif self.buckets:
            df = df.repartition(self.buckets, *self.cluster_by)
        elif self.partition_by or self.cluster_by:
            df = df.hint("rebalance", *(self.partition_by or self.cluster_by))
        df = df.observe(observation, *metrics)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        with tuned(
            df.sparkSession,
            _PARALLEL_WRITE_CONF if self.partition_by and not self.buckets else {},
        ):
            save((widen(df) if widen else df).write)
        written_partitions = frozenset(
            map(tuple, observation.get.get("partitions", ()))
        )
        if len(written_partitions) > MAX_PARTITIONS:
            raise ValueError(
                f"a write to {self.name} touched more than {MAX_PARTITIONS} partitions"
            )
        return WriteResult(observation.get["rows"], written_partitions)

    def _within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition filter, grouping the first partition column's many values into ``IN`` lists."""
        first_col, *other_cols = map(F.col, self.partition_by)
        first_values_by_rest = defaultdict(list)
        for first, *rest in partitions:
            first_values_by_rest[tuple(rest)].append(first)
        predicates = []
        for rest, values in first_values_by_rest.items():
            in_filter = (
                first_col.isin(values) | first_col.isNull()
                if None in values
                else first_col.isin(values)
            )
            eq_filters = [
                column.eqNullSafe(value)
                for column, value in zip(other_cols, rest, strict=True)
            ]
            predicates.append(reduce(and_, eq_filters, in_filter))
        return reduce(or_, predicates, F.lit(False))

    def _partition_clause(self, partition: Partition) -> str:
        spec = zip(self.partition_by, partition, strict=True)
        return f"PARTITION ({', '.join(f'{column} = {sql_text(value)}' for column, value in spec)})"

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.name} must be partitioned to be changed in place")


@dataclass(frozen=True)
class Warehouse:
    """The database where jobs store their tables."""

    spark: SparkSession
    database: str

    @classmethod
    def open(cls, spark: SparkSession, database: str | None = None) -> Self:
        """Open the database, creating it if it does not exist.

        Its tables are visible to later sessions only if they use the same metastore. If no name is given,
        create a new, empty database in the shared directory so that trial runs are isolated.
        """
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        else:
            database = f"trial_{uuid.uuid4().hex}"
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {sql_text(make_unique_path(spark, 'warehouse'))}"
            )
        return cls(spark, database)

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.database}.{name}",
            tuple(partition_by),
            tuple(cluster_by),
        )

    def customer_table(
        self, name: str, partition_by: Sequence[str] = ("process_date",)
    ) -> Table:
        """Return a table with few rows per ``id`` and partition, bucketed to join other customer tables without a shuffle."""
        return Table(
            self.spark,
            f"{self.database}.{name}",
            tuple(partition_by),
            ("id",),
            buckets=self.customer_buckets,
        )

    @cached_property
    def customer_buckets(self) -> int:
        """The bucket count for customer tables, persisted in the ``customer_buckets`` database property.

        Initialized on first use to the session's shuffle partition count, capped at the core count in local mode.
        """
        metadata = dict(
            self.spark.sql(f"DESCRIBE DATABASE EXTENDED {self.database}").collect()
        )
        if property_match := re.search(
            rf"\({_BUCKETS_PROPERTY},(\d+)\)", metadata["Properties"]
        ):
            return int(property_match[1])
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            num_buckets = min(num_buckets, sc.defaultParallelism)
        self.spark.sql(
            f"ALTER DATABASE {self.database} SET DBPROPERTIES ('{_BUCKETS_PROPERTY}' = '{num_buckets}')"
        )
        return num_buckets

    def publish(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        widen: SchemaWidener | None = None,
    ) -> DataFrame:
        """Overwrite a table and return its new contents. An empty ``df`` cannot replace a non-empty table."""
        table = self.table(name, cluster_by=cluster_by)
        table.replace(df, may_empty=False, widen=widen)
        return table.read()

    def model_folder(self) -> str:
        """Return the trained model directory, inside the database so models last as long as the tables that reference them."""
        return f"{self.spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/trained-models"


def sql_text(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_text(partition: Partition) -> Partition:
    """Convert partition values to strings, matching those parsed from partition paths."""
    return tuple(None if value is None else str(value) for value in partition)


def _parse_partition_path(path: str) -> Partition:
    """Parse the partition values from a path such as ``day=2026-03-01/company=000``."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _format_columns_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )
