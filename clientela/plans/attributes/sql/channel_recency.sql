-- The last purchase up to the end of February, overall and by channel.
SELECT id, company_id, max(transaction_date) AS last_date,
    max(transaction_date) FILTER (channel_class = 'DIGITAL') AS last_digital_date,
    max(transaction_date) FILTER (channel_class = 'PRESENCIAL') AS last_store_date,
    (DATE '2026-02-28' - last_date)::INTEGER AS recency_days,
    (DATE '2026-02-28' - last_digital_date)::INTEGER AS digital_recency_days,
    (DATE '2026-02-28' - last_store_date)::INTEGER AS store_recency_days,
    count(DISTINCT business_unit) AS business_units
FROM lines WHERE transaction_date <= DATE '2026-02-28' GROUP BY id, company_id
