-- Every month's buyers with a positive yearly amount, against that month's limits.
SELECT as_of AS process_date, id, amount AS annual_amount, top_limit, vip_limit, tier FROM store_tiers
