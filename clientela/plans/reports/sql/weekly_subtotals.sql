-- Sales by company, region and week, rolled up to a grand total.
WITH sales AS (
    SELECT company_id AS company, region AS area, date_trunc('week', transaction_date)::DATE AS week_start,
        gross, ticket, id
    FROM lines LEFT JOIN places USING (company_id, place_id)
)
SELECT (grouping(company) + grouping(area) + grouping(week_start))::INTEGER AS subtotal_level,
    if(grouping(company) = 1, 'TOTAL', company) AS company_id, if(grouping(area) = 1, 'TOTAL', area) AS region,
    week_start, sum(gross)::DECIMAL(18, 2) AS amount, count(DISTINCT ticket) AS tickets,
    count(DISTINCT id) AS customers, amount / customers AS spend_per_customer
FROM sales GROUP BY ROLLUP (company, area, week_start) HAVING count(*) > 0
