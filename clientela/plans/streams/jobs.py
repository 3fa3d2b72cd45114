"""Jobs that replay the archived tables through the streaming loads.

A replay writes the archive to a landing directory in two batches, recent days first, to simulate recovery
from an outage. The load stops after each batch and resumes from its checkpoint.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.business import RUN_DATE
from clientela.functions.numbers import holds
from clientela.plans.consent.events import FEED_KEY, EVENT_TO_FEED_COLUMNS
from clientela.plans.consent.jobs import consent_file_feed
from clientela.plans.consent.store import ConsentStore
from clientela.plans.streams.loads import (
    ingest_consent_files,
    follow_payments,
    follow_terminals,
)
from clientela.sources.tables import read_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import make_unique_path

RECENT_SINCE = RUN_DATE.replace(day=1)


def _split_by_recency(
    archive: DataFrame, arrival_col: str, recent_since: date
) -> list[DataFrame]:
    is_recent = F.col(arrival_col) >= recent_since
    return [archive.filter(is_recent), archive.filter(~holds(is_recent))]


def consent_feed_stream(
    spark: SparkSession, data_dir: str, recent_since: date = RECENT_SINCE
) -> DataFrame:
    """Load consent files as they arrive, in any order, with the same end state as the batch load."""
    feed = consent_file_feed(spark, make_unique_path(spark, "landing"))
    identity = read_table(spark, data_dir, "party_identity")
    store = ConsentStore(Warehouse.open(spark))
    checkpoint = make_unique_path(spark, "checkpoint")
    for batch_df in _split_by_recency(
        read_table(spark, data_dir, "consent_feed"), "file_date", recent_since
    ):
        feed.deliver(batch_df)
        ingest_consent_files(feed, identity, store, checkpoint)
    events = store.events.read().withColumnsRenamed(EVENT_TO_FEED_COLUMNS)
    detail_cols = (
        "id",
        "consent_id",
        "consent_type",
        "approval_channel_id",
        "signed_document",
        "file_date",
    )
    return events.select("company_id", "consent_date", *FEED_KEY, *detail_cols)


def late_payment_totals_stream(
    spark: SparkSession, data_dir: str, recent_since: date = RECENT_SINCE
) -> DataFrame:
    """Maintain daily payment totals by company and tender, including payments that arrive weeks or months late."""
    landing = make_unique_path(spark, "landing")
    checkpoint = make_unique_path(spark, "checkpoint")
    warehouse = Warehouse.open(spark)
    for batch_df in _split_by_recency(
        read_table(spark, data_dir, "ticket_payments"), "process_date", recent_since
    ):
        batch_df.write.parquet(landing, mode="append")
        totals_table = follow_payments(landing, warehouse, checkpoint)
    return totals_table.read().drop("payment_year")


def terminal_dedup_stream(
    spark: SparkSession, data_dir: str, recent_since: date = RECENT_SINCE
) -> DataFrame:
    """Deduplicate card payments across overlapping snapshots, including payments that only arrive late."""
    landing = make_unique_path(spark, "landing")
    checkpoint = make_unique_path(spark, "checkpoint")
    warehouse = Warehouse.open(spark)
    for batch_df in _split_by_recency(
        read_table(spark, data_dir, "terminal_snapshots"), "snapshot_date", recent_since
    ):
        batch_df.write.parquet(landing, mode="append")
        payments_table = follow_terminals(landing, warehouse, checkpoint)
    arrived_late = F.col("first_snapshot_date") > F.col("transaction_date")
    return (
        payments_table.read()
        .drop("month_start", "batch_id")
        .withColumn("arrived_late", arrived_late)
    )
