-- Every month meets the lines of its twelve months, and counts their tickets afresh.
WITH seen AS (
    SELECT months.as_of::DATE AS as_of, lines.*, date_diff('month', month_start, months.as_of) AS age
    FROM generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS months(as_of)
    JOIN lines ON month_start BETWEEN months.as_of - INTERVAL 11 MONTH AND months.as_of
    WHERE company_group IS NOT NULL
)
SELECT as_of AS process_date, id, company_group,
    coalesce(sum(gross) FILTER (age = 0 AND channel_class <> 'DIGITAL'), 0)::DECIMAL(18, 2) AS store_amount_1m,
    coalesce(sum(gross) FILTER (age = 0 AND channel_class = 'DIGITAL'), 0)::DECIMAL(18, 2) AS digital_amount_1m,
    coalesce(sum(gross) FILTER (age < 1), 0)::DECIMAL(18, 2) AS amount_1m,
    coalesce(sum(gross) FILTER (age < 3), 0)::DECIMAL(18, 2) AS amount_3m,
    coalesce(sum(gross) FILTER (age < 6), 0)::DECIMAL(18, 2) AS amount_6m,
    coalesce(sum(gross) FILTER (age < 9), 0)::DECIMAL(18, 2) AS amount_9m,
    coalesce(sum(gross) FILTER (age < 12), 0)::DECIMAL(18, 2) AS amount_12m,
    count(DISTINCT ticket) FILTER (age < 1) AS tickets_1m,
    count(DISTINCT ticket) FILTER (age < 3) AS tickets_3m,
    count(DISTINCT ticket) FILTER (age < 6) AS tickets_6m,
    count(DISTINCT ticket) FILTER (age < 9) AS tickets_9m,
    count(DISTINCT ticket) FILTER (age < 12) AS tickets_12m,
    (last_day(as_of) - max(transaction_date))::INT AS recency_days
FROM seen GROUP BY as_of, id, company_group
