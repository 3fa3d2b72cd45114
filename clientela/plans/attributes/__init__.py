"""Customer attributes derived from purchases, payments, contracts and browsing."""

from clientela.plans.attributes.browsing import (
    browsing_intent_flags,
    category_intent_flags,
    digital_attribute_load,
)
from clientela.plans.attributes.corporate import corporate_attribute_load
from clientela.plans.attributes.families import (
    attribute_column_backfill,
    attribute_families_full_width,
)
from clientela.plans.attributes.history import (
    attribute_history_load,
    history_sales_report,
)

__all__ = [
    "attribute_column_backfill",
    "attribute_families_full_width",
    "attribute_history_load",
    "browsing_intent_flags",
    "category_intent_flags",
    "corporate_attribute_load",
    "digital_attribute_load",
    "history_sales_report",
]
