"""Helpers for comparing Spark results with DuckDB queries and expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "blob": "binary",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if ``df`` has been collected, otherwise the initial plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_records((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that both sides have the same rows, including duplicates, within floating-point tolerance."""
    actual = _sort_records(actual)
    expected = _sort_records(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL query result."""
    expected = connection.sql(sql)
    assert df.dtypes == list(
        zip(expected.columns, map(_to_spark_type, expected.types), strict=True)
    )
    assert_same_rows(df.collect(), expected.fetchall())


def _to_spark_type(kind) -> str:
    if kind.id == "list":
        return f"array<{_to_spark_type(kind.children[0][1])}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(child)}' for name, child in kind.children)}>"
    name = str(kind).lower()
    return _SPARK_TYPE_NAMES.get(name, name)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.9g}") if isinstance(value, float) else value)
    )


def _sort_records(records: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, records), key=_sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
