-- Distinct tickets, days and months in each window, and the flags that follow from them.
SELECT id, window_months, count(DISTINCT ticket) AS tickets, count(DISTINCT transaction_date) AS active_days,
    count(DISTINCT month_start) AS active_months,
    tickets = 1 AS one_time,
    tickets >= 2 AND active_months = window_months AS habitual,
    2 * active_days >= DATE '2026-03-01' - window_start AS daily,
    count(DISTINCT month_start) FILTER (upper(jq2_value) = 'PAÑALES') = window_months AS nappies_every_month
FROM year_lines
LEFT JOIN products USING (company_id, product_item_id)
JOIN windows ON transaction_date >= window_start
WHERE ticket IS NOT NULL GROUP BY id, window_months, window_start
