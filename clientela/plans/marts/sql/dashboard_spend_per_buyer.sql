-- The department-store spend of active customers under each label of each product level.
SELECT category_level, [jq1_value, jq2_value, jq3_value][category_level] AS label,
    sum(gross)::DECIMAL(18, 2) AS amount, count(DISTINCT id) AS buyers, amount / buyers AS spend_per_buyer
FROM year_lines JOIN products USING (company_id, product_item_id), unnest([1, 2, 3]) AS levels(category_level)
WHERE company_id = '011' AND label IS NOT NULL AND id IN (SELECT id FROM valid_customers WHERE active)
GROUP BY category_level, label
