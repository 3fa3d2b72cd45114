-- A version for a product's first appearance, and for each one that differs from the one before.
WITH appearances AS (
    SELECT DISTINCT *, (product_name, brand_name, jq1_value, jq2_value, jq3_value, unit_price) AS state
    FROM product_snapshots
), versions AS (
    SELECT * FROM appearances
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_id, product_item_id ORDER BY process_date)
)
SELECT company_id, product_item_id, process_date AS start_date,
    coalesce(lead(process_date) OVER product, DATE '2099-12-31') AS end_date,
    lead(process_date) OVER product IS NULL AS flag_active,
    if(row_number() OVER product = 1, 'NEW', 'MODIFIED') AS change_type,
    product_name, brand_name, jq1_value, jq2_value, jq3_value, unit_price
FROM versions WINDOW product AS (PARTITION BY company_id, product_item_id ORDER BY process_date)
