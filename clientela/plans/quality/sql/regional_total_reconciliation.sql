-- The store sales that have a region, against all store sales.
SELECT month_start, company_id, sum(net)::DECIMAL(18, 2) AS amount,
    sum(if(region IS NULL, 0, net))::DECIMAL(18, 2) AS regional_amount,
    (regional_amount - amount)::DECIMAL(18, 2) AS difference,
    CASE WHEN 1000 * abs(difference) <= abs(amount) THEN 'PASS'
        WHEN 100 * abs(difference) <= abs(amount) THEN 'WARN' ELSE 'FAIL' END AS status
FROM lines LEFT JOIN places USING (company_id, place_id)
WHERE channel_class = 'PRESENCIAL' GROUP BY month_start, company_id
