"""Segments, contacts and campaign audiences."""

from clientela.plans.audiences.campaigns import (
    both_categories_cohort,
    campaign_audience,
    card_cross_sell_cohort,
)
from clientela.plans.audiences.contacts import best_contact, contact_coverage
from clientela.plans.audiences.segments import (
    cross_shopping,
    multi_company_identities,
    own_card_penetration,
    rfm_segments,
    segment_profile,
    trend_segments,
)
from clientela.plans.audiences.selections import attribute_audience, scored_audience

__all__ = [
    "attribute_audience",
    "best_contact",
    "both_categories_cohort",
    "campaign_audience",
    "card_cross_sell_cohort",
    "contact_coverage",
    "cross_shopping",
    "multi_company_identities",
    "own_card_penetration",
    "rfm_segments",
    "scored_audience",
    "segment_profile",
    "trend_segments",
]
