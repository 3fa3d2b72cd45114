"""Data profiling jobs for the ticket lines entry in the data catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions.parsing import read_number
from clientela.operators import profiling
from clientela.sources.tables import read_with_inferred_schema, read_table

CATEGORY_COLUMNS = (
    "transaction_type",
    "channel",
    "business_unit",
    "place_id",
    "campaign_desc",
)
NUMBER_COLUMNS = (
    "product_item_quantity",
    "product_item_gross_amount",
    "product_item_dsct_amount",
    "product_item_amount",
)


def profile_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, customers, tickets, places and days with data by month and company."""
    distinct_count_columns = {
        "customers": "id",
        "tickets": "transaction_id",
        "places": "place_id",
    }
    lines = read_table(spark, data_dir, "ticket_lines")
    return profiling.volume_profile(
        lines,
        "transaction_date",
        "process_date",
        ["company_id"],
        distinct_count_columns,
    )


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "ticket_lines"
) -> DataFrame:
    """Count the nulls and distinct values in each column of the table."""
    return profiling.column_profile(read_with_inferred_schema(spark, data_dir, table))


def profile_categories(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """List the most frequent values of each categorical column, with their shares within each company."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return profiling.category_profile(lines, CATEGORY_COLUMNS, ["company_id"], top)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and quartiles of parseable quantities and amounts for each company."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return profiling.numeric_profile(
        lines, NUMBER_COLUMNS, ["company_id"], read=read_number
    )


def profile_sample_days(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Count rows and customers on three randomly sampled days in each of the last twelve months."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return profiling.sampled_day_profile(
        lines,
        "transaction_date",
        seed=seed,
        row_count=F.count("*"),
        customers=F.count_distinct("id"),
    )
