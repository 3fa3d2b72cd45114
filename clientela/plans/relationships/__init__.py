"""Customer relationships: source-provided links, inferred links and household grouping."""

from clientela.plans.relationships.links import (
    canonical_links,
    family_neighbours,
    household_groups,
    household_profile,
    link_degrees,
)

__all__ = [
    "canonical_links",
    "family_neighbours",
    "household_groups",
    "household_profile",
    "link_degrees",
]
