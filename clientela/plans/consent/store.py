"""Consent tables, with their loads and data quality checks."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientela.business import BANK_COMPANY_CODES
from clientela.functions.numbers import holds
from clientela.operators import quality
from clientela.operators.joins import skew_join
from clientela.operators.merges import LoadCounts, upsert
from clientela.operators.rows import AUDIT_FIELDS, keep_latest, with_audit_columns
from clientela.plans.consent import events as consent
from clientela.plans.scorecard import Scorecard
from clientela.session import run_concurrently
from clientela.sources.feed import Feed
from clientela.sources.tables import CONSENT_FIELDS
from clientela.sources.warehouse import Partition, Table, Warehouse, WriteResult
from clientela.sources.workspace import StagingArea

log = logging.getLogger(__name__)

RECORD_SOURCE = "consent_feed"

EVENT_SCHEMA = f"{consent.EVENT_FIELDS}, file_date date, {AUDIT_FIELDS}"

EVENT_RULES = (
    quality.not_null("E1", "id"),
    quality.not_null("E2", "consent_date"),
    quality.unique("E3", ["company_id", "consent_date", "conset_transaction_id"]),
)
GRANT_RULES = (
    quality.accepted_values("G1", "company_id", BANK_COMPANY_CODES),
    quality.sql_rule(
        "G2",
        "a person granted consent to one company several times in a day",
        "SELECT company_id, consent_date, id, count(*) FROM {table} GROUP BY ALL HAVING count(*) > 1",
        within=consent.PARTITION_COLUMNS,
    ),
)


class MissingFileError(RuntimeError):
    """A daily file is missing or empty. This indicates a delivery failure, not a day without consents."""


@dataclass(frozen=True)
class StagedFiles:
    """The ``classified`` rows staged from the files for ``days``, and the raw row count of those files."""

    classified: DataFrame
    days: Sequence[date]
    rows_read: int

    @property
    def events(self) -> DataFrame:
        """Return the events eligible for loading, each with its ``file_date``."""
        return consent.staged_events(self.classified)


def ingest_files(feed: Feed, days: Sequence[date], staging: StagingArea) -> DataFrame:
    """Parse the files for ``days`` once and stage their rows in evenly sized partitions.

    Gzip files are not splittable, so the single task that reads each file only redistributes its rows.
    """
    return staging.keep(
        feed.read(days)
        .drop("file_path")
        .hint("rebalance", *consent.FEED_KEY, "consent_date_time")
    )


@dataclass(frozen=True)
class ConsentLoadResult(LoadCounts):
    """The row counts of a load and the partitions it wrote."""

    partitions: frozenset[Partition]


@dataclass(frozen=True)
class ScoredLoadResult:
    """The load result of each table for a run date, and the data quality ``scores``, one per rule."""

    events: ConsentLoadResult
    grants: ConsentLoadResult
    scores: list[Row]


class ConsentStore:
    """Manages the consent event, grant and reject tables of a warehouse.

    Loads accept raw rows for any number of days and give the same result as loading those days sequentially.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self.events = warehouse.table(
            "consent_events", consent.PARTITION_COLUMNS, cluster_by=["id"]
        )
        self.grants = warehouse.table(
            "consent_grants", consent.PARTITION_COLUMNS, cluster_by=["id"]
        )
        self.merged_events = warehouse.table(
            "consent_merged_events", ["consent_date"], cluster_by=["id"]
        )
        self.rejects = warehouse.table("consent_rejects", ["file_date"])
        self.scorecard = Scorecard(warehouse)

    def load_files(
        self,
        feed: Feed,
        days: Sequence[date],
        identity: DataFrame,
        keep_newer: bool = False,
    ) -> ConsentLoadResult:
        """Ingest the feed files for ``days`` and load them with ``load_events``."""
        with StagingArea(self._spark) as staging:
            return self.load_events(
                ingest_files(feed, days, staging), days, identity, keep_newer
            )

    def load_events(
        self,
        raw_df: DataFrame,
        days: Sequence[date],
        identity: DataFrame,
        keep_newer: bool = False,
    ) -> ConsentLoadResult:
        """Stage the raw rows for ``days`` and write them with ``replace_events``."""
        with self.stage(raw_df, days, identity) as staged:
            return self.replace_events(staged, keep_newer)

    @contextmanager
    def stage(
        self, raw_df: DataFrame, days: Sequence[date], identity: DataFrame
    ) -> Iterator[StagedFiles]:
        """Deduplicate the stored raw rows for ``days`` and resolve their identities, without modifying any table.

        Raises ``MissingFileError`` if any day has no rows.
        """
        with StagingArea(self._spark) as staging:
            classified, metrics = staging.keep_and_measure(
                consent.classify_events(
                    raw_df.filter(F.col("file_date").isin(*days)), identity
                ),
                rows=F.zeroifnull(F.sum("versions")),
                days=F.collect_set("file_date"),
            )
            missing_days = sorted(set(days) - set(metrics["days"]))
            if missing_days:
                raise MissingFileError(
                    f"no consent rows for {', '.join(map(str, missing_days))}"
                )
            yield StagedFiles(classified, days, metrics["rows"])

    def replace_events(
        self, staged: StagedFiles, keep_newer: bool = False
    ) -> ConsentLoadResult:
        """Overwrite each (consent date, company) partition that has events in the staged files.

        By default, a replayed file overwrites the stored data. Use ``keep_newer`` for out-of-order files to
        preserve partitions loaded from a later file. Rows with an invalid date go to the rejects table.
        """
        events = (
            consent.keep_latest_file_events(staged.events)
            if len(staged.days) > 1
            else staged.events
        )
        if keep_newer and self.events.exists():
            stored = self.events.read(self.events.partitions_of(staged.events)).groupBy(
                *consent.PARTITION_COLUMNS
            )
            events = skew_join(
                events,
                stored.agg(F.max("file_date").alias("stored_from")),
                consent.PARTITION_COLUMNS,
            )
            events = events.filter(
                ~holds(F.col("stored_from") > F.col("file_date"))
            ).drop("stored_from")
        write_events = partial(
            self.events.replace_partitions, with_audit_columns(events, RECORD_SOURCE)
        )
        write_result, _ = run_concurrently(
            self._spark, write_events, partial(self._set_aside, staged)
        )
        return _build_load_result(self.events, staged.rows_read, write_result)

    def merge_events(
        self, raw_df: DataFrame, days: Sequence[date], identity: DataFrame
    ) -> ConsentLoadResult:
        """Upsert events from incremental files that contain only changes. No events are deleted."""
        with self.stage(raw_df, days, identity) as staged:
            self._set_aside(staged)
            min_file_date = F.min("file_date")
            batch = keep_latest(
                staged.events,
                consent.EVENT_KEY,
                ["file_date"],
                first_file_date=min_file_date,
            )
            batch = with_audit_columns(
                batch.withColumnRenamed("file_date", "last_file_date"), RECORD_SOURCE
            )
            write_result = upsert(
                self.merged_events,
                batch,
                consent.EVENT_KEY,
                insert_only=["first_file_date"],
            )
        return _build_load_result(self.merged_events, staged.rows_read, write_result)

    def load_grants(self, partitions: Collection[Partition]) -> ConsentLoadResult:
        """Rebuild the given grant partitions from the stored events, clearing any that no longer have grants."""
        events = self.events.read(partitions)
        grants = with_audit_columns(consent.grants(events), RECORD_SOURCE)
        write_grants = partial(self.grants.replace_partitions, grants, partitions)
        return _build_load_result(
            self.grants, *run_concurrently(self._spark, events.count, write_grants)
        )

    def score_events(
        self, run_date: date, replaced: Collection[Partition] | None = None
    ) -> DataFrame:
        """Record table-wide quality scores for events against the stored rules, reading only changed partitions."""
        return self.scorecard.score_table(
            self.events, EVENT_RULES, run_date, replaced=replaced
        )

    def score_grants(
        self, run_date: date, replaced: Collection[Partition] | None = None
    ) -> DataFrame:
        """Record table-wide quality scores for grants against the stored rules, reading only changed partitions."""
        return self.scorecard.score_table(
            self.grants, GRANT_RULES, run_date, replaced=replaced
        )

    def load_and_score(self, staged: StagedFiles, run_date: date) -> ScoredLoadResult:
        """Write and score the events, then the grants. Safe to rerun after a failure."""
        events_result = self.replace_events(staged)
        event_scores = self.score_events(run_date, events_result.partitions)
        grants_result = self.load_grants(events_result.partitions)
        grant_scores = self.score_grants(run_date, events_result.partitions)
        return ScoredLoadResult(
            events_result,
            grants_result,
            event_scores.collect() + grant_scores.collect(),
        )

    def flag_events(self, partitions: Collection[Partition] | None = None) -> None:
        """Add any missing row-level quality columns and populate them for ``partitions`` (all by default)."""
        self.events.add_columns(StructType.fromDDL(quality.FLAG_SCHEMA))
        rules = self.scorecard.rules("consent_events", EVENT_RULES)
        self.events.replace_partitions(
            quality.flag_invalid_rows(self.events.read(partitions), rules)
        )

    def _set_aside(self, staged: StagedFiles) -> None:
        rejected = staged.classified.filter(F.col("outcome") == consent.BAD_DATE)
        self.rejects.replace_partitions(
            rejected.select("file_date", *CONSENT_FIELDS),
            [(day,) for day in staged.days],
        )


def _build_load_result(
    table: Table, rows_read: int, write_result: WriteResult
) -> ConsentLoadResult:
    log.info("%s: read %d rows, wrote %d", table.name, rows_read, write_result.rows)
    return ConsentLoadResult(rows_read, write_result.rows, write_result.partitions)
