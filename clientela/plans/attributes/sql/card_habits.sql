-- For each of four traits, the value with the most card payments and the one with the greatest amount.
WITH traits AS (
    SELECT id, paid, commerce_id AS merchant, segment AS trade, district, bank
    FROM terminal_payments LEFT JOIN merchants USING (commerce_id)
    WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28'
), measured AS (
    SELECT id, trait, value, count(*) AS uses, sum(paid) AS amount
    FROM traits UNPIVOT INCLUDE NULLS (value FOR trait IN (merchant, trade, district, bank)) GROUP BY ALL
)
PIVOT measured ON trait IN ('merchant', 'trade', 'district', 'bank')
USING first(value ORDER BY value IS NULL, uses DESC, value) AS by_payments,
    first(value ORDER BY value IS NULL, amount DESC, value) AS by_amount
GROUP BY id
