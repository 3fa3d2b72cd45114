"""Reports on sales, payments and coupons."""

from clientela.plans.reports.coupons import (
    campaign_performance,
    coupon_label_match,
    coupon_top_movers,
)
from clientela.plans.reports.credit import lender_region_balances
from clientela.plans.reports.cube import sales_sketch_cube, sketch_period_counts
from clientela.plans.reports.lifecycle import coupon_lifecycle_sales
from clientela.plans.reports.overlaps import (
    cross_shopping_estimates,
    customer_overlap_estimates,
)
from clientela.plans.reports.payments import (
    employer_name_match,
    issuer_market_share,
    share_of_wallet,
    split_payments,
    top_merchants,
)
from clientela.plans.reports.periods import (
    adaptive_year_on_year,
    period_change,
    period_totals,
    store_top_movers,
)
from clientela.plans.reports.sales import (
    brand_ranking,
    daily_sales_summary,
    geo_level_sales,
    hourly_sales_summary,
    monthly_sales_report,
    product_series_summary,
    store_monthly_series,
    weekly_subtotals,
)

__all__ = [
    "adaptive_year_on_year",
    "brand_ranking",
    "campaign_performance",
    "coupon_label_match",
    "coupon_lifecycle_sales",
    "coupon_top_movers",
    "cross_shopping_estimates",
    "customer_overlap_estimates",
    "daily_sales_summary",
    "employer_name_match",
    "geo_level_sales",
    "hourly_sales_summary",
    "issuer_market_share",
    "lender_region_balances",
    "monthly_sales_report",
    "period_change",
    "period_totals",
    "product_series_summary",
    "sales_sketch_cube",
    "share_of_wallet",
    "sketch_period_counts",
    "split_payments",
    "store_monthly_series",
    "store_top_movers",
    "top_merchants",
    "weekly_subtotals",
]
