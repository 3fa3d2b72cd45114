"""Orchestration of the daily consent job: pre-load checks, event and grant loads, then quality scoring per run date."""

import logging
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.dates import ONE_DAY, Period
from clientela.plans.consent.events import classify_events
from clientela.plans.consent.gate import FRESHNESS, ConsentGate
from clientela.plans.consent.store import ConsentStore, StagedFiles, ingest_files
from clientela.sources.control import literal_table
from clientela.sources.feed import Feed
from clientela.sources.warehouse import Warehouse
from clientela.sources.workspace import StagingArea

log = logging.getLogger(__name__)

# The bank's time zone has no daylight saving time, so a fixed offset is enough.
BUSINESS_TIME_ZONE = timezone(timedelta(hours=-5))

_LOG_SCHEMA = """
    run_date date, status string, rows_in_file bigint, events_written bigint, grants_written bigint,
    partitions_replaced bigint, failed_rules bigint, message string"""


@dataclass(frozen=True)
class _LogEntry:
    run_date: date
    status: str
    rows_in_file: int = 0
    events_written: int = 0
    grants_written: int = 0
    partitions_replaced: int = 0
    failed_rules: int | None = None
    message: str | None = None


class RunStoppedError(RuntimeError):
    """Raised when a run date fails. All earlier dates are loaded; the failed date and later ones still need to run."""

    def __init__(self, resume_from: date, reason: str) -> None:
        super().__init__(
            f"the consent job stopped: {reason}; resume from {resume_from}"
        )
        self.resume_from = resume_from


def resolve_run_period(
    start: date | None = None, end: date | None = None, on: date | None = None
) -> Period:
    """Return the period from ``start`` to ``end`` if given, otherwise the single date ``on``, defaulting to today."""
    if start or end:
        if not (start and end):
            raise ValueError("a range of run dates needs both a start and an end")
        return Period(start, end)
    day = on or datetime.now(BUSINESS_TIME_ZONE).date()
    return Period(day, day)


class ConsentRunner:
    """Runs the consent job on a feed; each run date loads the previous day's file.

    Each date is checked, loaded, scored and logged before the next one modifies any table. Only the steps that modify
    no table (reading the files and joining them to the large identity map) are batched, up to ``batch_days`` dates at
    a time, so the batch size never affects the stored data.
    """

    def __init__(
        self,
        feed: Feed,
        identity: DataFrame,
        warehouse: Warehouse,
        batch_days: int = 31,
    ) -> None:
        if batch_days < 1:
            raise ValueError("a batch holds at least one day")
        self._feed = feed
        self._identity = identity
        self._batch_days = batch_days
        self.gate = ConsentGate(identity, warehouse)
        self.store = ConsentStore(warehouse)
        self.run_log = warehouse.table("consent_run_log")

    def run(self, period: Period, attempt: int = 1) -> None:
        """Run each date in ``period`` in order. The first failure is logged and raises ``RunStoppedError``."""
        start = period.start
        while start <= period.end:
            batch = self._batch_from(start, period.end)
            self._run_batch(batch, attempt)
            start = batch.end + ONE_DAY

    def _batch_from(self, start: date, end: date) -> Period:
        """Return the next batch of run dates. A date with a missing file ends the batch, since no later date will run."""
        days = Period(start, min(end, start + (self._batch_days - 1) * ONE_DAY)).days()
        return Period(
            start,
            next(
                (day for day in days if not self._feed.has_file(day - ONE_DAY)),
                days[-1],
            ),
        )

    def _run_batch(self, batch: Period, attempt: int) -> None:
        with StagingArea(self._feed.spark) as staging:
            try:
                feed_df = ingest_files(
                    self._feed, [day - ONE_DAY for day in batch.days()], staging
                )
                checks = self.gate.evaluate(feed_df, batch)
                classified = staging.keep(
                    classify_events(feed_df, self._identity), partition_by=["file_date"]
                )
            except Exception as error:
                if batch.start == batch.end:
                    raise self._stopped(
                        batch.start, attempt, f"reading raised {type(error).__name__}"
                    ) from error
                log.warning(
                    "reading the files for %s to %s failed; taking them one at a time",
                    *astuple(batch),
                )
                for run_date in batch.days():
                    self._run_batch(Period(run_date, run_date), attempt)
            else:
                with self.store.scorecard.run_of_loads():
                    for run_date in batch.days():
                        self._run_date(
                            run_date,
                            checks.filter(F.col("run_date") == run_date),
                            classified,
                            attempt,
                        )

    def _run_date(
        self, run_date: date, checks: DataFrame, classified: DataFrame, attempt: int
    ) -> None:
        (freshness_check,) = checks.filter(F.col("check_type") == FRESHNESS).collect()
        try:
            self.gate.record(checks)
            if not freshness_check.stop_process:
                self._log(
                    self._load(run_date, classified, freshness_check.records_evaluated),
                    attempt,
                )
        except Exception as error:
            raise self._stopped(
                run_date, attempt, f"the load raised {type(error).__name__}"
            ) from error
        if freshness_check.stop_process:
            raise self._stopped(run_date, attempt, freshness_check.stop_reason)

    def _load(
        self, run_date: date, classified: DataFrame, rows_in_file: int
    ) -> _LogEntry:
        file_date = run_date - ONE_DAY
        staged = StagedFiles(
            classified.filter(F.col("file_date") == file_date),
            [file_date],
            rows_in_file,
        )
        result = self.store.load_and_score(staged, run_date)
        failed_rules = sum(score.dq_status == "fail" for score in result.scores)
        if failed_rules:
            log.warning(
                "%d quality rule(s) fail after the run of %s", failed_rules, run_date
            )
        counts = (
            rows_in_file,
            result.events.written,
            result.grants.written,
            len(result.events.partitions),
        )
        return _LogEntry(run_date, "SUCCESS", *counts, failed_rules)

    def _stopped(self, run_date: date, attempt: int, reason: str) -> RunStoppedError:
        self._log(_LogEntry(run_date, "FAILED", message=reason), attempt)
        return RunStoppedError(run_date, reason)

    def _log(self, entry: _LogEntry, attempt: int) -> None:
        entry_df = literal_table(self._feed.spark, [astuple(entry)], _LOG_SCHEMA)
        self.run_log.append(
            entry_df.withColumns(
                {"attempt": F.lit(attempt), "logged_at": F.current_timestamp()}
            )
        )
