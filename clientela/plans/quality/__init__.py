"""Data quality rules, acceptance checks, reconciliations and profiles."""

from clientela.plans.quality.anomalies import daily_sales_anomalies, sales_history_audit
from clientela.plans.quality.drift import period_quantile_drift
from clientela.plans.quality.loads import (
    buyer_identity_coverage,
    freshness_gate_history,
    load_acceptance_check,
    period_completeness,
    ticket_rule_scores,
)
from clientela.plans.quality.profiles import (
    profile_categories,
    profile_columns,
    profile_numeric,
    profile_sample_days,
    profile_volume,
)
from clientela.plans.quality.results import (
    payment_reconciliation,
    regional_total_reconciliation,
    sales_result_validation,
)

__all__ = [
    "buyer_identity_coverage",
    "daily_sales_anomalies",
    "freshness_gate_history",
    "load_acceptance_check",
    "payment_reconciliation",
    "period_completeness",
    "period_quantile_drift",
    "profile_categories",
    "profile_columns",
    "profile_numeric",
    "profile_sample_days",
    "profile_volume",
    "regional_total_reconciliation",
    "sales_history_audit",
    "sales_result_validation",
    "ticket_rule_scores",
]
