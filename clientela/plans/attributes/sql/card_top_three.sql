-- The first three of each customer's values, sorted by payments and by amount.
WITH spans(span, first_day) AS (
    VALUES ('15d', DATE '2026-02-14'), ('1m', DATE '2026-02-01'), ('3m', DATE '2025-12-01'),
        ('6m', DATE '2025-09-01'), ('12m', DATE '2025-03-01')
), described AS (
    SELECT id, span, paid, unnest(['bank', 'card_type', 'trade', 'merchant']) AS dimension,
        unnest([bank, payment_card_type, segment, commerce_id]) AS value
    FROM terminal_payments LEFT JOIN merchants USING (commerce_id)
    JOIN spans ON transaction_date BETWEEN first_day AND DATE '2026-02-28'
), sums AS (
    SELECT id, span, dimension, value, count(*) AS payments, sum(paid) AS amount
    FROM described WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT id, span, dimension,
        list(value ORDER BY payments DESC, value) AS often, list(value ORDER BY amount DESC, value) AS much
    FROM sums GROUP BY ALL
)
SELECT id, span, dimension,
    often[1] AS top1_by_payments, often[2] AS top2_by_payments, often[3] AS top3_by_payments,
    much[1] AS top1_by_amount, much[2] AS top2_by_amount, much[3] AS top3_by_amount
FROM ranked
