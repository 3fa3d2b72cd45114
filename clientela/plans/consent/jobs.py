"""Consent jobs that run on the archived feed in a data directory.

The archive stores the bank's daily files as a single table. Jobs that operate on the files themselves
first recreate them in the bank's delivery layout.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.business import BANK_COMPANY_CODES, RUN_DATE
from clientela.functions import alias_columns
from clientela.functions.dates import ONE_DAY, Period
from clientela.plans.batches import split_backlog_and_latest, delivery_dates
from clientela.plans.consent import events as consent
from clientela.plans.consent.gate import ConsentGate
from clientela.plans.consent.run import ConsentRunner, RunStoppedError
from clientela.plans.consent.store import ConsentStore, MissingFileError, StagedFiles
from clientela.plans.scorecard import RESULT_SCHEMA
from clientela.sources.control import collect_bounded, literal_table
from clientela.sources.feed import Feed
from clientela.sources.tables import CONSENT_FIELDS, read_table
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea, make_unique_path

FILE_NAME = "CONSENTS"

# Default range of file dates to reprocess.
REPLAY_PERIOD = Period(date(2026, 2, 13), date(2026, 2, 25))

SCORE_COLUMNS = ("total_records", "invalid_records", "pct_compliance", "dq_status")


def consent_file_feed(
    spark: SparkSession, root: str, name: str = FILE_NAME, line_end: str = "\n"
) -> Feed:
    """Return the feed of the bank's daily consent files under ``root``, with ``line_end`` as the line separator."""
    return Feed(spark, root, name, CONSENT_FIELDS, line_end)


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "consent_feed"), read_table(
        spark, data_dir, "party_identity"
    )


def _archive_to_feed(archive: DataFrame) -> Feed:
    feed = consent_file_feed(
        archive.sparkSession, make_unique_path(archive.sparkSession, "consent-files")
    )
    feed.deliver(archive)
    return feed


def _run_period(feed: Feed) -> Period:
    days = feed.delivered_dates()
    if not days:
        raise MissingFileError("the feed has no files, so there are no dates to run")
    return Period(days[0] + ONE_DAY, days[-1] + ONE_DAY)


def consent_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily gzip consent files as text, deriving each row's ``file_date`` from the file name."""
    feed = _archive_to_feed(read_table(spark, data_dir, "consent_feed"))
    return feed.read(feed.delivered_dates()).drop("file_path")


def consent_integrity_gate(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """For each run date, check that the previous day's file arrived and count null and duplicate keys."""
    archive, identity = _read_sources(spark, data_dir)
    feed = _archive_to_feed(archive)
    gate = ConsentGate(identity, Warehouse.open(spark, database))
    results = gate.evaluate(feed.read(feed.delivered_dates()), _run_period(feed))
    gate.record(results)
    return results


def consent_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each consent file's row count by load outcome, so that no rows are silently dropped."""
    return consent.load_funnel_counts(
        consent.classify_events(*_read_sources(spark, data_dir))
    )


def consent_event_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the consent files into the event table, overwriting the partitions that each file affects."""
    archive, identity = _read_sources(spark, data_dir)
    feed = _archive_to_feed(archive)
    store = ConsentStore(Warehouse.open(spark, database))
    for days in split_backlog_and_latest(feed.delivered_dates()):
        store.load_files(feed, days, identity)
    return store.events.read().select(*consent.EVENT_COLUMNS)


def consent_grants_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Sync the grants table with the event table after each event load."""
    archive, identity = _read_sources(spark, data_dir)
    store = ConsentStore(Warehouse.open(spark, database))
    for days in split_backlog_and_latest(delivery_dates(archive, "file_date")):
        store.load_grants(store.load_events(archive, days, identity).partitions)
    return store.grants.read().select(*consent.GRANT_COLUMNS)


def consent_event_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert consent events by key, so that a late-arriving row does not overwrite its entire daily partition."""
    archive, identity = _read_sources(spark, data_dir)
    store = ConsentStore(Warehouse.open(spark, database))
    for days in split_backlog_and_latest(delivery_dates(archive, "file_date")):
        store.merge_events(archive, days, identity)
    events = store.merged_events.read().withColumnsRenamed(
        consent.EVENT_TO_FEED_COLUMNS
    )
    detail_columns = (
        "company_id",
        "id",
        "consent_id",
        "consent_type",
        "approval_channel_id",
        "consent_date",
    )
    return events.select(
        *consent.FEED_KEY, *detail_columns, "first_file_date", "last_file_date"
    )


def consent_quality_scores(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load events and grants, and score both tables against their stored quality rules."""
    archive, identity = _read_sources(spark, data_dir)
    store = ConsentStore(Warehouse.open(spark, database))
    store.load_grants(
        store.load_events(
            archive, delivery_dates(archive, "file_date"), identity
        ).partitions
    )
    scores = store.score_events(run_date).union(store.score_grants(run_date))
    return scores.select("rule_id", *SCORE_COLUMNS)


def consent_row_flags(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Add the row-level quality columns to the event table, and flag events that violate a rule."""
    archive, identity = _read_sources(spark, data_dir)
    store = ConsentStore(Warehouse.open(spark, database))
    store.load_events(archive, delivery_dates(archive, "file_date"), identity)
    store.flag_events()
    events = store.events.read().withColumnsRenamed(consent.EVENT_TO_FEED_COLUMNS)
    flag_columns = ("dq_flag_ind", "dq_config_id", "dq_control_msg")
    return events.select(
        "company_id", "consent_date", *consent.FEED_KEY, "id", *flag_columns
    )


def consent_range_run(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    batch_days: int = 31,
) -> DataFrame:
    """Run the full daily consent job for every date in the feed, and return the run log.

    A missing file stops the job. It is then restarted from the next date, as an operator would do once
    the bank confirms that the file will not be delivered. Any other failure is re-raised.
    """
    archive, identity = _read_sources(spark, data_dir)
    feed = _archive_to_feed(archive)
    runner = ConsentRunner(feed, identity, Warehouse.open(spark, database), batch_days)
    period = _run_period(feed)
    start, attempt = period.start, 1
    while start <= period.end:
        try:
            runner.run(Period(start, period.end), attempt)
            break
        except RunStoppedError as error:
            if error.__cause__ is not None:
                raise
            start, attempt = error.resume_from + ONE_DAY, attempt + 1
    count_columns = (
        "rows_in_file",
        "events_written",
        "grants_written",
        "partitions_replaced",
    )
    return runner.run_log.read().select("run_date", "attempt", "status", *count_columns)


def consent_range_replay(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    start: date = REPLAY_PERIOD.start,
    end: date = REPLAY_PERIOD.end,
) -> DataFrame:
    """Load the feed, reprocess the files dated ``start`` to ``end``, and count events and grants per partition."""
    archive, identity = _read_sources(spark, data_dir)
    feed = _archive_to_feed(archive)
    store = ConsentStore(Warehouse.open(spark, database))
    file_dates = feed.delivered_dates()
    for days in (file_dates, [day for day in file_dates if start <= day <= end]):
        store.load_grants(store.load_files(feed, days, identity).partitions)

    keys = ["company_id", "consent_date"]
    events = store.events.read().groupBy(keys)
    events = events.agg(
        *alias_columns(source_file_date=F.max("file_date"), events=F.count("*"))
    )
    grants = store.grants.read().groupBy(keys).agg(F.count("*").alias("grants"))
    return events.join(grants, keys, "left").fillna(0, "grants")


def consent_quality_history(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    start: date = REPLAY_PERIOD.start,
    end: date = REPLAY_PERIOD.end,
) -> DataFrame:
    """Load the feed file by file, replay those dated ``start`` to ``end``, and return the quality scores after each.

    Scores cover the full event and grants tables but are computed incrementally: each load reads only the partitions it
    replaced and reuses stored counts for the rest. The result is read from ``quality_results``, which every load appends to.
    """
    archive, identity = _read_sources(spark, data_dir)
    store = ConsentStore(Warehouse.open(spark, database))
    days = delivery_dates(archive, "file_date")
    phases = {"LOAD": days, "REPLAY": [day for day in days if start <= day <= end]}
    runs = set()
    store.scorecard.results.ensure(StructType.fromDDL(RESULT_SCHEMA))
    with StagingArea(spark) as staging, store.scorecard.run_of_loads():
        classified = staging.keep(
            consent.classify_events(archive, identity), partition_by=["file_date"]
        )
        row_counts = dict(
            collect_bounded(archive.groupBy("file_date").count(), len(days), "files")
        )
        for phase, file_dates in phases.items():
            for day in file_dates:
                staged = StagedFiles(
                    classified.filter(F.col("file_date") == day), [day], row_counts[day]
                )
                result = store.load_and_score(staged, day + ONE_DAY)
                runs |= {
                    (score.run_id, phase, day, len(result.events.partitions))
                    for score in result.scores
                }
    runs = literal_table(
        spark,
        runs,
        "run_id string, phase string, file_date date, partitions_replaced bigint",
    )
    history = store.scorecard.results.read().join(runs, "run_id")
    return history.select(
        "phase", "file_date", "rule_id", "partitions_replaced", *SCORE_COLUMNS
    )


def consent_identity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the identity of every bank customer in the consent files, to preview which ones a backfill would exclude.

    ``is_known`` is true if the customer is in the identity map; ``id`` comes from their latest record and may still be null.
    """
    archive, identity = _read_sources(spark, data_dir)
    bank_rows = archive.filter(
        F.col("company_id").isin(*BANK_COMPANY_CODES) & (F.col("party_id") != "")
    )
    metrics = alias_columns(
        feed_rows=F.count("*"),
        first_file_date=F.min("file_date"),
        last_file_date=F.max("file_date"),
    )
    parties = bank_rows.groupBy(*consent.IDENTITY_KEY).agg(*metrics)
    identities = consent.get_latest_identities(
        identity, bank_rows, backfill=True
    ).withColumn("is_known", F.lit(True))
    return parties.join(identities, list(consent.IDENTITY_KEY), "left").fillna(
        False, "is_known"
    )


def consents_in_force(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE - ONE_DAY
) -> DataFrame:
    """Return the consents active on ``as_of``; a later rejection revokes an earlier grant."""
    return consent.get_active_grants(
        consent.decisions(*_read_sources(spark, data_dir)), as_of
    )


def consent_daily_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count group-wide consent decisions, grants and distinct people granting, by company and day."""
    decisions = consent.decisions(*_read_sources(spark, data_dir))
    decisions = decisions.filter(F.col("conset_id") == consent.GROUP_PURPOSE)
    return decisions.groupBy("company_id", "consent_date").agg(
        F.count("*").alias("decisions"),
        F.count_if(consent.is_grant()).alias("grants"),
        F.count_distinct(F.when(consent.is_grant(), F.col("id"))).alias(
            "people_granting"
        ),
    )
