-- Spend by the price tier that the catalog gives a brand within its division.
WITH tiered AS (
    SELECT *, (
        SELECT min(label) FROM code_lists AS tier
        WHERE list_name = 'brand_tier' AND tier.company_id = year_lines.company_id
            AND upper(code) = upper(jq1_value) AND upper(subcode) = upper(brand_name)
    ) AS price_tier
    FROM year_lines JOIN products USING (company_id, product_item_id)
)
SELECT id, company_id, upper(jq1_value) AS division, price_tier, sum(gross)::DECIMAL(18, 2) AS amount,
    count(DISTINCT ticket) AS tickets, max(read_gross_amount) AS max_line
FROM tiered WHERE price_tier IS NOT NULL GROUP BY ALL
