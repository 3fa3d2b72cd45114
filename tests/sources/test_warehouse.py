from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.sources.warehouse import EmptyRefreshError, Warehouse
from tests.comparison import get_physical_plan, rows

SCHEMA = "value int, day date, company string"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
STORED_ROWS = [(1, MONDAY, "000"), (2, MONDAY, "1000"), (3, TUESDAY, "000")]


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table(
        "readings", partition_by=["day", "company"], cluster_by=["value"]
    )
    table.replace(frame(STORED_ROWS, SCHEMA))
    return table


def test_replace_partitions_overwrites_only_partitions_in_batch(table, frame):
    write_result = table.replace_partitions(
        frame([(7, MONDAY, "000"), (8, MONDAY, "000")], SCHEMA)
    )
    assert (write_result.rows, write_result.partitions) == (2, {(MONDAY, "000")})
    assert rows(table.read()) == [
        *STORED_ROWS[1:],
        (7, MONDAY, "000"),
        (8, MONDAY, "000"),
    ]


def test_replace_partitions_preserves_other_partitions_in_externally_created_table(
    warehouse, frame
):
    table = warehouse.table("inherited", partition_by=["day", "company"])
    frame(STORED_ROWS, SCHEMA).write.partitionBy("day", "company").saveAsTable(
        table.name
    )
    table.replace_partitions(frame([(7, MONDAY, "000")], SCHEMA))
    assert rows(table.read()) == [*STORED_ROWS[1:], (7, MONDAY, "000")]


def test_replace_partitions_rejects_table_with_coarser_partitioning(warehouse, frame):
    by_day = warehouse.table("readings", partition_by=["day"])
    by_day.replace(frame(STORED_ROWS, SCHEMA))
    by_day_and_company = warehouse.table("readings", partition_by=["day", "company"])
    with pytest.raises(ValueError, match="is partitioned by"):
        by_day_and_company.replace_partitions(frame([(7, MONDAY, "000")], SCHEMA))
    assert rows(by_day.read(), "value", "day", "company") == STORED_ROWS


def test_replace_partitions_clears_in_scope_partitions_missing_from_batch(table, frame):
    write_result = table.replace_partitions(
        frame([], SCHEMA), scope=[(MONDAY, "1000"), (TUESDAY, "it's absent")]
    )
    assert write_result.rows == 0
    assert rows(table.read()) == [STORED_ROWS[0], STORED_ROWS[2]]


def test_failed_write_leaves_partitions_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.lit("broken")).cast("int")
    )
    with pytest.raises(PySparkException, match="broken"):
        table.replace_partitions(failing_df, scope=[(MONDAY, "000")])
    assert rows(table.read()) == STORED_ROWS


def test_replace_drops_all_existing_partitions(table, frame):
    table.replace(frame([(9, TUESDAY, "1000")], SCHEMA))
    assert rows(table.read()) == [(9, TUESDAY, "1000")]


def test_refresh_preserves_existing_rows_on_failure_and_moves_them_to_standby_on_success(
    warehouse, table, frame
):
    with pytest.raises(PySparkException, match="broken"):
        table.replace(
            table.read().withColumn("value", F.raise_error(F.lit("broken")).cast("int"))
        )
    with pytest.raises(EmptyRefreshError):
        table.replace(frame([], SCHEMA), may_empty=False)
    assert rows(table.read()) == STORED_ROWS
    table.replace(frame(STORED_ROWS[:1], SCHEMA))
    assert (rows(table.read()), rows(warehouse.table("readings_standby").read())) == (
        STORED_ROWS[:1],
        STORED_ROWS,
    )


def test_refresh_can_read_from_target_table_and_allows_later_partition_overwrite(
    table, frame
):
    table.replace(table.read().filter("value > 1"))
    table.replace_partitions(frame([(9, TUESDAY, "000")], SCHEMA))
    assert rows(table.read()) == [STORED_ROWS[1], (9, TUESDAY, "000")]


def test_reads_selected_partitions_including_null_values(table, frame):
    table.append(frame([(4, None, "000"), (5, TUESDAY, None)], SCHEMA))
    partitions = [(MONDAY, "1000"), (None, "000"), (TUESDAY, None)]
    assert rows(table.read(partitions), "value") == [(2,), (4,), (5,)]
    assert table.read([]).isEmpty()


def test_add_columns_is_idempotent_and_new_columns_default_to_null(table, frame):
    target_schema = StructType.fromDDL("value int, note string")
    with pytest.raises(ValueError, match="no column note"):
        table.append(frame([], f"note string, {SCHEMA}"))
    assert table.add_columns(target_schema) == ["note"]
    assert table.add_columns(target_schema) == []
    table.append(frame([(4, MONDAY, "000")], SCHEMA))
    assert rows(table.read(), "value", "note") == [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, set_conf):
    set_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    table = warehouse.table("hot", partition_by=["day"])
    table.append(spark.range(200_000, numPartitions=8).withColumn("day", F.lit(MONDAY)))
    assert table.read().select("_metadata.file_name").distinct().count() > 1


def test_version_changes_only_for_written_partitions(table, frame):
    special_chars_value = "a/b=c %20ñ"
    table.append(frame([(4, None, special_chars_value)], SCHEMA))
    before = table.versions()
    assert before.keys() == set(table.stored_partitions()) and rows(
        table.read(before)
    ) == rows(table.read())
    table.replace_partitions(frame(STORED_ROWS[:1], SCHEMA), scope=[(TUESDAY, "000")])
    after = table.versions()
    assert {key for key in before if before[key] == after.get(key)} == {
        (str(MONDAY), "1000"),
        (None, special_chars_value),
    }
    assert len(after) == 3


def test_customer_tables_preserve_bucketing_and_join_without_shuffle(
    spark, warehouse, set_conf
):
    def make_customers(month):
        return spark.range(200).select(
            F.col("id").cast("string"),
            F.lit(date(2026, month, 1)).alias("process_date"),
        )

    warehouse.customer_table("first").replace_partitions(
        make_customers(1).union(make_customers(2))
    )
    num_buckets = warehouse.customer_buckets
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    first_table, second_table = map(
        Warehouse.open(spark, warehouse.database).customer_table, ("first", "second")
    )
    first_table.replace_partitions(make_customers(2).filter("id != '7'"))
    for _ in range(2):
        second_table.replace(make_customers(2))
    assert (
        len(first_table.read().inputFiles()),
        len(second_table.read().inputFiles()),
    ) == (2 * num_buckets, num_buckets)
    joined_df = first_table.read().join(second_table.read(), "id")
    assert len(joined_df.collect()) == 399 and "Exchange" not in get_physical_plan(
        joined_df
    )
