"""Streaming loads that ingest files as they arrive."""

from clientela.plans.streams.jobs import (
    consent_feed_stream,
    late_payment_totals_stream,
    terminal_dedup_stream,
)

__all__ = [
    "consent_feed_stream",
    "late_payment_totals_stream",
    "terminal_dedup_stream",
]
