"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientela.session import build_session, tuned
from clientela.sources.control import literal_table
from clientela.sources.tables import SCHEMAS
from clientela.sources.warehouse import Warehouse
from tests.comparison import connect_duckdb
from tests.odd_rows import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On tiny tables, code generation and file listing dominate the runtime.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a small ``DataFrame`` from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture
def warehouse(spark):
    return Warehouse.open(spark)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(tuned(spark, conf))


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes dict rows to a data directory. Omitted columns are null and omitted tables empty."""

    def write_tables(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("tables")
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            pq.write_table(
                pa.Table.from_pylist(rows_by_table.get(name, []), schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return write_tables


@pytest.fixture(scope="session")
def data_dir(sample_tables, tmp_path_factory):
    """Return a directory of the smallest sample tables, with duplicate, null and malformed rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(sample_tables / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    return connect_duckdb(data_dir)
