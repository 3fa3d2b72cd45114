-- Every day against the same weekday of the eight weeks before it, within five median distances.
WITH daily AS (
    SELECT company_id, transaction_date AS sales_date, sum(net) AS amount, count(DISTINCT transaction_id) AS tickets
    FROM lines GROUP BY ALL
), days AS (
    SELECT company_id, sales_date, measure, amount IS NULL AS silent, sales_date - DATE '2024-01-01' AS days_before,
        coalesce(if(measure = 'amount', amount, tickets), 0)::DECIMAL(18, 2) AS observed
    FROM (SELECT DISTINCT company_id FROM lines)
    CROSS JOIN (
        SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-03-14', INTERVAL 1 DAY))::DATE AS sales_date
    )
    CROSS JOIN unnest(['amount', 'tickets']) AS measures(measure)
    LEFT JOIN daily USING (company_id, sales_date)
), expectations AS (
    SELECT *, if(days_before >= 56, median(observed::DECIMAL(22, 4)) OVER (
        PARTITION BY company_id, measure, days_before % 7 ORDER BY sales_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ), NULL) AS expected
    FROM days
), spreads AS (
    SELECT *, if(days_before >= 112, median(abs(observed - expected)) OVER (
        PARTITION BY company_id, measure ORDER BY sales_date ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING
    ), NULL)::DECIMAL(22, 4) AS spread
    FROM expectations
)
SELECT company_id, sales_date, measure, observed, expected, spread,
    (expected - 5 * spread)::DECIMAL(22, 4) AS range_low, (expected + 5 * spread)::DECIMAL(22, 4) AS range_high,
    CASE WHEN spread IS NULL THEN 'NO_HISTORY' WHEN silent AND expected > 0 THEN 'OUTAGE'
        WHEN observed > range_high THEN 'HIGH' WHEN observed < range_low THEN 'LOW' ELSE 'OK' END AS status
FROM spreads
