"""Jobs for the bank's consent feed: daily loads, data quality checks and active consents."""

from clientela.plans.consent.jobs import (
    consent_daily_grants,
    consent_event_load,
    consent_event_upsert,
    consent_feed_read,
    consent_grants_load,
    consent_identity_backfill,
    consent_integrity_gate,
    consent_load_funnel,
    consent_quality_history,
    consent_quality_scores,
    consent_range_replay,
    consent_range_run,
    consent_row_flags,
    consents_in_force,
)

__all__ = [
    "consent_daily_grants",
    "consent_event_load",
    "consent_event_upsert",
    "consent_feed_read",
    "consent_grants_load",
    "consent_identity_backfill",
    "consent_integrity_gate",
    "consent_load_funnel",
    "consent_quality_history",
    "consent_quality_scores",
    "consent_range_replay",
    "consent_range_run",
    "consent_row_flags",
    "consents_in_force",
]
