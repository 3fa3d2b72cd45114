-- Every payment counts on the day on which it was made.
SELECT payment_date, company_id, payment_tender_class, count(*) AS payments, sum(paid)::DECIMAL(18, 2) AS paid,
    count(*) FILTER (process_date - payment_date > 13) AS late_payments,
    max(process_date - payment_date)::INTEGER AS max_delay_days
FROM payments GROUP BY ALL
