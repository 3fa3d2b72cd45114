"""Helpers for moving small control data, such as rules, dates and segment names, between the driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientela.functions.dates import Period


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows. Uses Arrow, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_date_spine(
    spark: SparkSession, period: Period, column: str, unit: str = "day"
) -> DataFrame:
    """Return one row per day, week or month of the period, stepping from its start date."""
    dates = F.sequence(
        F.lit(period.start), F.lit(period.end), F.expr(f"INTERVAL 1 {unit}")
    )
    return spark.range(1, numPartitions=1).select(F.explode(dates).alias(column))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raises ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, but there are more")
    return rows


def to_local_dataframe(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Collect a small result into a local DataFrame that can be reused without recomputation."""
    return literal_table(
        df.sparkSession, collect_bounded(df, limit, description), df.schema
    )


def collect_distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Return the column's sorted distinct non-null values. Raises ``ValueError`` if there are more than ``limit``."""
    values = df.select(column).dropna().distinct()
    return sorted(
        row[0] for row in collect_bounded(values, limit, f"values of {column}")
    )
