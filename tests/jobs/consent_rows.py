"""Synthetic consent feed and identity rows for tests."""

from datetime import date

from clientela.sources.tables import CONSENT_FIELDS, SCHEMAS

FEED_SCHEMA = SCHEMAS["consent_feed"]
IDENTITY_SCHEMA = "party_id string, company_id string, id string, process_date date"

IDENTITIES = [
    ("P1", "000", "OLD", date(2025, 1, 1)),
    ("P1", "000", "ONE", date(2026, 1, 1)),
    ("P2", "1000", "TWO", date(2026, 1, 1)),
    ("P3", "000", "THREE", date(2026, 1, 1)),
    ("P4", "000", None, None),
]


def march(day: int) -> date:
    return date(2026, 3, day)


def make_feed_row(
    file_day: int, event_id: str, party: str = "P1", day: int = 1, **overrides: str
) -> tuple:
    """Build a feed row granting consent for the group's purpose on ``day`` of March, with optional field overrides."""
    values = {
        "company_id": "000",
        "consent_transaction_id": event_id,
        "party_id": party,
        "consent_id": "CP_2",
        "consent_type": "otorgado",
        "consent_date": str(march(day)),
        "approval_channel_name": "Portal",
        **overrides,
    }
    return (march(file_day), *map(values.get, CONSENT_FIELDS))


# Three daily files. The second resends 1 March with only a rejection, and the third contains a late-arriving row.
THREE_FILE_FEED_ROWS = [
    make_feed_row(1, "e1"),
    make_feed_row(1, "e2", "P2", company_id="1000"),
    make_feed_row(2, "e3", "P3", consent_type="rechazado"),
    make_feed_row(2, "e4", day=2),
    make_feed_row(2, "e5", "P3", day=2),
    make_feed_row(3, "e6", "P4", day=2),
    make_feed_row(3, "e7", day=3),
]
EVENTS_AFTER_THREE_FILES = [("e2",), ("e3",), ("e6",), ("e7",)]
