-- The size and coverage of the ticket lines by month and company.
SELECT month_start, company_id, count(*) AS row_count, count(DISTINCT id) AS customers,
    count(DISTINCT transaction_id) AS tickets, count(DISTINCT place_id) AS places,
    count(DISTINCT transaction_date) AS days, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date, max(process_date - transaction_date)::INTEGER AS max_delay_days
FROM lines GROUP BY ALL
