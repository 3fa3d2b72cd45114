import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest

from clientela.functions.dates import Period
from clientela.operators.quality import score_rules
from clientela.operators.rows import AUDIT_COLUMNS
from clientela.plans.consent.events import (
    classify_events,
    get_latest_identities,
    get_active_grants,
)
from clientela.plans.consent.jobs import consent_file_feed
from clientela.plans.consent.run import (
    ConsentRunner,
    RunStoppedError,
    resolve_run_period,
)
from clientela.plans.consent.store import (
    EVENT_RULES,
    GRANT_RULES,
    ConsentStore,
    MissingFileError,
    ingest_files,
)
from clientela.sources.tables import read_table
from clientela.sources.workspace import StagingArea
from tests.comparison import get_physical_plan, rows
from tests.jobs.consent_rows import (
    EVENTS_AFTER_THREE_FILES,
    FEED_SCHEMA,
    IDENTITIES,
    IDENTITY_SCHEMA,
    THREE_FILE_FEED_ROWS,
    make_feed_row,
    march,
)


@pytest.fixture
def identity(frame):
    return frame(IDENTITIES, IDENTITY_SCHEMA)


@pytest.fixture
def store(warehouse):
    return ConsentStore(warehouse)


def test_file_load_writes_events_grants_and_rejects(spark, store, frame, identity):
    feed_rows = [
        make_feed_row(1, "granted", consent_date_time="10:00"),
        make_feed_row(
            1, "granted", consent_date_time="09:00", consent_type="rechazado"
        ),
        make_feed_row(1, "other bank code", "P2", company_id="1000"),
        make_feed_row(1, "rejected", "P3", consent_type="rechazado"),
        make_feed_row(1, "other purpose", "P3", consent_id="CP_1"),
        make_feed_row(1, "stranger", "P9"),
        make_feed_row(1, "other company", company_id="010"),
        make_feed_row(1, "bad date", consent_date="2026-02-30"),
        make_feed_row(1, ""),
    ]
    event_load = store.load_events(frame(feed_rows, FEED_SCHEMA), [march(1)], identity)
    grant_load = store.load_grants(event_load.partitions)

    assert (
        event_load.read,
        event_load.written,
        grant_load.read,
        grant_load.written,
    ) == (9, 4, 4, 2)
    assert rows(store.grants.read(), "company_id", "id", "approval_channel_name") == [
        ("000", "ONE", None),
        ("1000", "TWO", None),
    ]
    assert rows(store.rejects.read(), "consent_date") == [("2026-02-30",)]
    assert all(
        all(row)
        for table in (store.events, store.grants)
        for row in rows(table.read(), *AUDIT_COLUMNS)
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))


@pytest.mark.parametrize("batches", [[[1], [2], [3], [3]], [[1, 2, 3]]])
def test_batch_load_matches_daily_loads(store, frame, identity, batches):
    for days in batches:
        event_load = store.load_events(
            frame(THREE_FILE_FEED_ROWS, FEED_SCHEMA), list(map(march, days)), identity
        )
        store.load_grants(event_load.partitions)
    assert (
        rows(store.events.read(), "conset_transaction_id") == EVENTS_AFTER_THREE_FILES
    )
    assert rows(store.grants.read(), "consent_date", "id") == [
        (march(1), "TWO"),
        (march(2), None),
        (march(3), "ONE"),
    ]


def test_empty_file_date_fails_load_before_any_write(store, frame, identity):
    with pytest.raises(MissingFileError, match="2026-03-04"):
        store.load_events(
            frame(THREE_FILE_FEED_ROWS, FEED_SCHEMA), [march(3), march(4)], identity
        )
    assert not store.events.exists() and not store.rejects.exists()


def test_small_feed_filters_identity_map_before_shuffle(spark, data_dir, frame):
    feed_df = frame(THREE_FILE_FEED_ROWS, FEED_SCHEMA)
    plan = get_physical_plan(
        get_latest_identities(read_table(spark, data_dir, "party_identity"), feed_df)
    )
    assert plan.index("partial_max") < plan.index("LeftSemi")


def test_later_or_same_day_rejection_revokes_grant(frame):
    histories = {
        "withdrew": [(1, "otorgado"), (2, "rechazado")],
        "returned": [(1, "rechazado"), (2, "otorgado")],
        "unclear": [(2, "otorgado"), (2, None)],
        "withdraws later": [(1, "otorgado"), (9, "rechazado")],
    }
    events = [
        (id_, "000", "CP_2", march(day), status)
        for id_, history in histories.items()
        for day, status in history
    ]
    schema = "id string, company_id string, conset_id string, consent_date date, consent_type string"
    assert rows(
        get_active_grants(frame(events, schema), march(5)), "id", "granted_on"
    ) == [
        ("returned", march(2)),
        ("withdraws later", march(1)),
    ]


def test_run_period_precedence_is_range_then_date_then_today():
    assert resolve_run_period(march(1), march(3), march(9)) == Period(
        march(1), march(3)
    )
    assert resolve_run_period(on=march(9)) == Period(march(9), march(9))
    assert len(resolve_run_period().days()) == 1
    with pytest.raises(ValueError, match="both"):
        resolve_run_period(start=march(1))


@pytest.fixture
def feed(spark, tmp_path, frame):
    """Return a feed with files for March 1 and 3; the March 2 file is missing."""
    feed = consent_file_feed(spark, str(tmp_path))
    feed.deliver(
        frame([row for row in THREE_FILE_FEED_ROWS if row[0] != march(2)], FEED_SCHEMA)
    )
    return feed


def test_run_stops_at_missing_file_and_resumes_from_failed_date(
    feed, identity, warehouse, frame
):
    runner = ConsentRunner(feed, identity, warehouse)
    with pytest.raises(RunStoppedError, match="resume from 2026-03-03") as exc_info:
        runner.run(Period(march(2), march(4)))
    assert rows(runner.store.events.read(), "conset_transaction_id") == [
        ("e1",),
        ("e2",),
    ]
    assert rows(runner.gate.decisions.read(), "run_date", "stop_reason") == [
        (march(2), None),
        (march(3), "no consent rows for 2026-03-02"),
    ]

    feed.deliver(
        frame([row for row in THREE_FILE_FEED_ROWS if row[0] == march(2)], FEED_SCHEMA)
    )
    runner.run(Period(exc_info.value.resume_from, march(4)), attempt=2)
    assert (
        rows(runner.store.events.read(), "conset_transaction_id")
        == EVENTS_AFTER_THREE_FILES
    )
    assert rows(
        runner.run_log.read(),
        "attempt",
        "run_date",
        "status",
        "events_written",
        "failed_rules",
    ) == [
        (1, march(2), "SUCCESS", 2, 0),
        (1, march(3), "FAILED", 0, None),
        (2, march(3), "SUCCESS", 3, 0),
        (2, march(4), "SUCCESS", 2, 1),
    ]
    assert runner.store.scorecard.results.read().count() == 15


@pytest.fixture
def whole_feed(spark, tmp_path, frame):
    feed = consent_file_feed(spark, str(tmp_path))
    feed.deliver(frame(THREE_FILE_FEED_ROWS, FEED_SCHEMA))
    return feed


@pytest.mark.parametrize("batch_days", [1, 31])
def test_every_date_is_scored_regardless_of_batch_size(
    whole_feed, identity, warehouse, batch_days
):
    runner = ConsentRunner(whole_feed, identity, warehouse, batch_days)
    runner.run(Period(march(2), march(4)))
    assert rows(runner.run_log.read(), "run_date", "failed_rules") == [
        (march(2), 0),
        (march(3), 0),
        (march(4), 1),
    ]
    scores_df = runner.store.scorecard.results.read()
    assert rows(scores_df.groupBy("process_date").count()) == [
        (march(2), 5),
        (march(3), 5),
        (march(4), 5),
    ]
    assert rows(runner.gate.decisions.read(), "run_date") == [
        (march(2),),
        (march(3),),
        (march(4),),
    ]


@pytest.mark.parametrize("step", ["score_events", "load_grants"])
def test_step_failure_writes_nothing_for_later_dates(
    whole_feed, identity, warehouse, monkeypatch, step
):
    runner = ConsentRunner(whole_feed, identity, warehouse)
    monkeypatch.setattr(runner.store, step, Mock(side_effect=OSError))
    with pytest.raises(RunStoppedError, match="resume from 2026-03-02"):
        runner.run(Period(march(2), march(4)))
    assert rows(runner.run_log.read(), "run_date", "status") == [(march(2), "FAILED")]
    assert rows(runner.store.events.read(), "conset_transaction_id") == [
        ("e1",),
        ("e2",),
    ]
    assert rows(runner.gate.decisions.read(), "run_date") == [(march(2),)]


def test_load_parses_files_only_once(spark, whole_feed, identity):
    with StagingArea(spark) as staging:
        assert "FileScan csv" not in get_physical_plan(
            classify_events(ingest_files(whole_feed, [march(1)], staging), identity)
        )


def test_corrupt_file_fails_its_run_date_and_preserves_earlier_dates(
    feed, identity, warehouse, tmp_path
):
    # Write a synthetic malformed file with too few fields.
    (tmp_path / "20260302/0").mkdir(parents=True)
    (tmp_path / "20260302/0/CONSENTS_20260302.txt.gz").write_bytes(
        gzip.compress(b"cut|short\n")
    )
    runner = ConsentRunner(feed, identity, warehouse)
    with pytest.raises(RunStoppedError, match="resume from 2026-03-03"):
        runner.run(Period(march(2), march(4)))
    assert rows(runner.run_log.read(), "run_date", "status") == [
        (march(2), "SUCCESS"),
        (march(3), "FAILED"),
    ]
    assert rows(runner.store.events.read(), "conset_transaction_id") == [
        ("e1",),
        ("e2",),
    ]


@pytest.mark.parametrize(
    ("step", "resume_from"),
    [("score_events", 4), ("load_grants", 3), ("score_grants", 4)],
)
def test_quality_scores_match_full_recompute_after_failed_date(
    whole_feed, identity, warehouse, monkeypatch, step, resume_from
):
    runner = ConsentRunner(whole_feed, identity, warehouse)
    runner.run(Period(march(2), march(2)))
    monkeypatch.setattr(runner.store, step, Mock(side_effect=OSError))
    with pytest.raises(RunStoppedError):
        runner.run(Period(march(3), march(4)))
    ConsentRunner(whole_feed, identity, warehouse).run(
        Period(march(resume_from), march(4)), attempt=2
    )

    expected_df = score_rules(runner.store.events.read(), EVENT_RULES).union(
        score_rules(runner.store.grants.read(), GRANT_RULES)
    )
    latest_df = runner.store.scorecard.results.read().filter(
        "process_date = '2026-03-04'"
    )
    assert rows(latest_df, *expected_df.columns) == rows(expected_df)


def test_keys_above_broadcast_threshold_still_filter_identity_map_before_shuffle(
    spark, data_dir, set_conf
):
    identity_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("party_identity", "consent_feed")
    )
    expected = rows(get_latest_identities(identity_df, feed_df))
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = get_latest_identities(identity_df, feed_df)
    plan = get_physical_plan(result_df)
    assert rows(result_df) == expected
    assert (
        plan.index("partial_max")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
        < plan.index("bit_or")
    )
