-- Monthly spend, with pharmacy spend filled in on February's rows only.
WITH monthly AS (
    SELECT month_start AS process_date, id, sum(net)::DECIMAL(18, 2) AS amount_1m FROM lines GROUP BY 1, 2
), pharmacy AS (
    SELECT DATE '2026-02-01' AS process_date, id,
        (sum(net) FILTER (month_start >= DATE '2026-02-01'))::DECIMAL(18, 2) AS pha_amount_1m,
        (sum(net) FILTER (month_start >= DATE '2025-12-01'))::DECIMAL(18, 2) AS pha_amount_3m,
        sum(net)::DECIMAL(18, 2) AS pha_amount_12m
    FROM year_lines WHERE company_group = 'pha' GROUP BY id
)
SELECT * FROM monthly LEFT JOIN pharmacy USING (process_date, id)
