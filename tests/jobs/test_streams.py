from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from clientela.plans.consent.jobs import consent_file_feed
from clientela.plans.consent.store import ConsentStore
from clientela.plans.streams.loads import (
    ingest_consent_files,
    follow_payments,
    follow_terminals,
)
from clientela.sources.warehouse import Table
from clientela.streaming.feeds import ingest_feed
from tests.comparison import rows
from tests.jobs.consent_rows import (
    EVENTS_AFTER_THREE_FILES,
    FEED_SCHEMA,
    IDENTITIES,
    IDENTITY_SCHEMA,
    THREE_FILE_FEED_ROWS,
    march,
)

JANUARY = date(2026, 1, 5)


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that fails a load after its table write but before Spark commits the micro-batch."""
    original_write = Table.replace_partitions

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("made-up crash")

    def run(load):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "replace_partitions", write_then_fail)
            load()

    return run


def test_consent_ingestion_handles_out_of_order_and_multipart_files(
    spark, frame, warehouse, tmp_path
):
    feed = consent_file_feed(spark, str(tmp_path / "landing"))
    store = ConsentStore(warehouse)
    for days, files_per_batch in (([3], 1), ([1, 2], 10), ([], 10)):
        feed.deliver(
            frame(
                [row for row in THREE_FILE_FEED_ROWS if row[0].day in days], FEED_SCHEMA
            ),
            rows_per_file=1,
        )
        ingest_consent_files(
            feed,
            frame(IDENTITIES, IDENTITY_SCHEMA),
            store,
            str(tmp_path / "state"),
            files_per_batch,
        )
    assert (
        rows(store.events.read(), "conset_transaction_id") == EVENTS_AFTER_THREE_FILES
    )


def test_restart_skips_processed_files(spark, frame, tmp_path):
    feed = consent_file_feed(spark, str(tmp_path / "landing"))
    loaded = []
    for days in ([2], [1, 3], []):
        feed.deliver(
            frame(
                [row for row in THREE_FILE_FEED_ROWS if row[0].day in days], FEED_SCHEMA
            )
        )
        ingest_feed(
            feed,
            lambda batch_df, dates: loaded.append((dates, batch_df.count())),
            str(tmp_path / "state"),
        )
    assert loaded == [([march(2)], 3), ([march(1), march(3)], 4)]


def test_late_payment_is_counted_once_on_payment_date_after_crash(
    frame, warehouse, tmp_path, crashing
):
    schema = "payment_date date, process_date date, payment_amount double, payment_tender_class string"

    def write_to_landing(*payments):
        frame(payments, schema).coalesce(1).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )

    def load():
        return follow_payments(
            str(tmp_path / "landing"), warehouse, str(tmp_path / "state")
        )

    write_to_landing(
        (JANUARY, date(2026, 1, 18), 10.0, "CASH"), (march(1), None, 1.0, "CASH")
    )
    load()
    write_to_landing((JANUARY, march(6), -2.5, "CASH"))
    crashing(load)
    assert rows(
        load().read(),
        "payment_date",
        "payments",
        "paid",
        "late_payments",
        "max_delay_days",
    ) == [
        (JANUARY, 2, 7.5, 1, 60),
        (march(1), 1, 1, 0, None),
    ]


def test_batch_replay_is_idempotent(frame, warehouse, tmp_path, crashing):
    schema = "snapshot_date date, transaction_date date, transaction_ticket string, product_item_gross_amount double"

    def write_to_landing(*snapshots):
        frame(snapshots, schema).coalesce(1).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )

    def load():
        return follow_terminals(
            str(tmp_path / "landing"), warehouse, str(tmp_path / "state")
        )

    write_to_landing((march(9), JANUARY, "a", 99.0), (march(9), JANUARY, None, 1.0))
    load()
    write_to_landing(
        (JANUARY, JANUARY, "a", 5.0),
        (JANUARY, JANUARY, "a", None),
        (march(2), march(1), "b", None),
    )
    crashing(load)
    columns = (
        "transaction_ticket",
        "first_snapshot_date",
        "last_snapshot_date",
        "copies",
        "amount",
    )
    assert rows(load().read(), *columns) == [
        ("a", JANUARY, march(9), 3, 5),
        ("b", march(2), march(2), 1, None),
    ]
