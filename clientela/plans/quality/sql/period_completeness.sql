-- For each company and month, the days of the table's span without a line.
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS day
    FROM ticket_lines
), companies AS (
    SELECT company_id FROM ticket_lines UNION SELECT unnest(['010', '011', '015', '024', '025', '048'])
), calendar AS (
    SELECT company_id, day, NOT EXISTS (
        SELECT 1 FROM ticket_lines AS sold WHERE sold.company_id = companies.company_id AND transaction_date = day
    ) AS missing
    FROM companies, days
)
SELECT company_id, date_trunc('month', day)::DATE AS month_start, count(*)::INTEGER AS expected_days,
    count(*) FILTER (missing)::INTEGER AS missing_days,
    coalesce(list(day ORDER BY day) FILTER (missing), []) AS missing_dates,
    CASE WHEN missing_days = 0 THEN 'PASS' WHEN 2 * missing_days > expected_days THEN 'FAIL'
        ELSE 'WARN' END AS status
FROM calendar GROUP BY 1, 2
