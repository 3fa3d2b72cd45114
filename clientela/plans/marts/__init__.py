"""Customer data marts and the dashboard queries built on them."""

from clientela.plans.marts.dashboard import (
    dashboard_activity_trend,
    dashboard_distributions,
    dashboard_folded_shares,
    dashboard_kpi_cards,
    dashboard_spend_per_buyer,
)
from clientela.plans.marts.monthly import monthly_mart_run

__all__ = [
    "dashboard_activity_trend",
    "dashboard_distributions",
    "dashboard_folded_shares",
    "dashboard_kpi_cards",
    "dashboard_spend_per_buyer",
    "monthly_mart_run",
]
