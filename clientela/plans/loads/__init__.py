"""Load jobs for the cleaned sales base tables and the product and place master tables."""

from clientela.plans.loads.masters import place_master_upsert, product_master_history
from clientela.plans.loads.sales import sales_base_load, terminal_transaction_load

__all__ = [
    "place_master_upsert",
    "product_master_history",
    "sales_base_load",
    "terminal_transaction_load",
]
