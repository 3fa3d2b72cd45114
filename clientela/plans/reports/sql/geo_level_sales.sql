-- Each line counts in its region, among the provinces if it is there, and in the nation.
WITH sales AS (
    SELECT * FROM lines LEFT JOIN places USING (company_id, place_id)
), placed AS (
    SELECT 'REGION' AS geo_level, region AS area, * FROM sales WHERE region IS NOT NULL
    UNION ALL SELECT 'GROUP', 'PROVINCIAS', * FROM sales WHERE region NOT IN ('CAPITAL', 'PUERTO')
    UNION ALL SELECT 'NATIONAL', 'TOTAL', * FROM sales
)
SELECT month_start, company_id, geo_level, area, sum(net)::DECIMAL(18, 2) AS amount,
    count(DISTINCT ticket) AS tickets, count(DISTINCT id) AS customers, count(DISTINCT place_id) AS places
FROM placed GROUP BY ALL
