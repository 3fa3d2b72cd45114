"""Incremental streaming loads. Each processes the files that arrived since its last checkpoint, then stops."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.functions import alias_columns
from clientela.functions.dates import month_start
from clientela.functions.numbers import coalesce_zero, total
from clientela.functions.parsing import parse_amount
from clientela.plans.consent.store import EVENT_SCHEMA, ConsentStore
from clientela.sources.feed import Feed
from clientela.sources.tables import stream_table
from clientela.sources.warehouse import Table, Warehouse
from clientela.streaming.feeds import ingest_feed
from clientela.streaming.sinks import (
    process_available_batches,
    merge_batch_aggregates,
    upsert_streaming_totals,
)

# Payments normally reach the warehouse this many days after they are made.
USUAL_DELAY_DAYS = 13

PAYMENT_TOTALS_KEY = ("payment_date", "company_id", "payment_tender_class")
TERMINAL_PAYMENT_KEY = ("transaction_date", "transaction_ticket")


def ingest_consent_files(
    feed: Feed,
    identity: DataFrame,
    store: ConsentStore,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> None:
    """Load new consent files into the event table. An older file never overwrites newer records."""
    store.events.ensure(StructType.fromDDL(EVENT_SCHEMA))
    load_batch = partial(store.load_events, identity=identity, keep_newer=True)
    ingest_feed(feed, load_batch, checkpoint, files_per_batch)


def follow_payments(
    landing: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int = 1000
) -> Table:
    """Aggregate new payments into daily totals by payment date and upsert the result.

    The state store holds one row per day, company and tender, so it grows with time rather than payment volume.
    """
    table = warehouse.table(
        "daily_payment_totals",
        partition_by=["payment_year"],
        cluster_by=["payment_date"],
    )
    payments = stream_table(
        warehouse.spark, landing, "ticket_payments", files_per_batch
    )
    delay_days = F.datediff("process_date", "payment_date")
    totals = payments.groupBy(*PAYMENT_TOTALS_KEY).agg(
        F.count("*").alias("payments"),
        total(coalesce_zero(parse_amount("payment_amount"))).alias("paid"),
        F.count_if(delay_days > USUAL_DELAY_DAYS).alias("late_payments"),
        F.max(delay_days).alias("max_delay_days"),
    )
    totals = totals.withColumn("payment_year", F.year("payment_date"))
    upsert_streaming_totals(
        totals, table, ["payment_year", *PAYMENT_TOTALS_KEY], checkpoint
    )
    return table


def follow_terminals(
    landing: str, warehouse: Warehouse, checkpoint: str, files_per_batch: int = 1000
) -> Table:
    """Deduplicate new terminal snapshots and merge them into a table with one row per card payment.

    A duplicate can arrive months after the payment, so every payment must be retained. The deduplication state
    is kept in the table, partitioned by month, rather than in a state store that would grow without bound.
    """
    table = warehouse.table(
        "terminal_payments",
        partition_by=["month_start"],
        cluster_by=TERMINAL_PAYMENT_KEY,
    )
    snapshots = stream_table(
        warehouse.spark, landing, "terminal_snapshots", files_per_batch
    )
    payment_records = snapshots.dropna(subset=TERMINAL_PAYMENT_KEY).select(
        *TERMINAL_PAYMENT_KEY,
        *alias_columns(
            month_start=month_start("transaction_date"),
            first_snapshot_date="snapshot_date",
            last_snapshot_date="snapshot_date",
            copies=F.lit(1),
            amount=parse_amount("product_item_gross_amount"),
        ),
    )
    earliest_date_then_max_amount = F.struct(
        -F.unix_date("first_snapshot_date"), "amount"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_aggregates(
            table,
            batch_df,
            batch_id,
            ["month_start", *TERMINAL_PAYMENT_KEY],
            first_snapshot_date=F.min("first_snapshot_date"),
            last_snapshot_date=F.max("last_snapshot_date"),
            copies=F.sum("copies"),
            amount=F.max(earliest_date_then_max_amount)["amount"],
        )

    process_available_batches(payment_records, merge_batch, checkpoint)
    return table
