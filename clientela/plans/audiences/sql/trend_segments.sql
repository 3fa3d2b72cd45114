-- The last three months against the three before, with a tolerance of a tenth.
WITH quarters AS (
    SELECT id, company_group,
        sum(if(month_start >= DATE '2025-12-01', net, 0))::DECIMAL(18, 2) AS amount,
        sum(if(month_start < DATE '2025-12-01', net, 0))::DECIMAL(18, 2) AS amount_prior,
        count(DISTINCT ticket) FILTER (month_start >= DATE '2025-12-01') AS tickets,
        count(DISTINCT ticket) FILTER (month_start < DATE '2025-12-01') AS tickets_prior
    FROM year_lines WHERE month_start >= DATE '2025-09-01' AND company_group IS NOT NULL GROUP BY ALL
)
SELECT *,
    CASE WHEN 10 * abs(amount - amount_prior) <= abs(amount_prior) THEN 'FLAT'
        WHEN amount > amount_prior THEN 'UP' ELSE 'DOWN' END AS amount_trend,
    CASE WHEN 10 * abs(tickets - tickets_prior) <= tickets_prior THEN 'FLAT'
        WHEN tickets > tickets_prior THEN 'UP' ELSE 'DOWN' END AS tickets_trend
FROM quarters
