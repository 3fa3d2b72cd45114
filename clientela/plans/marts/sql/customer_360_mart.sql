-- One row per valid customer, with department-store spend nested by category.
WITH categories AS (
    SELECT id, jq1_value, jq2_value, jq3_value, sum(gross)::DECIMAL(18, 2) AS amount
    FROM year_lines LEFT JOIN products USING (company_id, product_item_id)
    WHERE company_id = '011' GROUP BY ALL
), nested AS (
    SELECT id, list(
        struct_pack(jq1_value, jq2_value, jq3_value, amount)
        ORDER BY jq1_value NULLS FIRST, jq2_value NULLS FIRST, jq3_value NULLS FIRST
    ) AS category_spend
    FROM categories GROUP BY id
), years AS (
    SELECT id, max(amount) FILTER (as_of = DATE '2026-02-01') AS now,
        max(amount) FILTER (as_of = DATE '2026-01-01') AS earlier
    FROM store_years GROUP BY id
)
SELECT id, coalesce(gender, 'NO DEFINIDO') AS gender, coalesce(region, 'NO DEFINIDO') AS region,
    coalesce(now, 0) AS amount_12m, coalesce(earlier, 0) AS amount_12m_prior, channel_segment, tier, category_spend
FROM valid_customers LEFT JOIN years USING (id) LEFT JOIN nested USING (id)
