-- A ticket's payments agree with its lines within 0.1%, or nearly so within 1%.
WITH sold AS (
    SELECT company_id, transaction_id, sum(net)::DECIMAL(18, 2) AS lines_amount FROM lines GROUP BY ALL
), settled AS (
    SELECT company_id, transaction_id, sum(paid)::DECIMAL(18, 2) AS paid_amount FROM payments GROUP BY ALL
)
SELECT company_id, transaction_id, lines_amount, paid_amount,
    (paid_amount - lines_amount)::DECIMAL(18, 2) AS difference,
    CASE WHEN paid_amount IS NULL THEN 'NO_PAYMENT' WHEN lines_amount IS NULL THEN 'NO_LINES'
        WHEN 1000 * abs(difference) <= abs(lines_amount) THEN 'PASS'
        WHEN 100 * abs(difference) <= abs(lines_amount) THEN 'WARN' ELSE 'FAIL' END AS status
FROM sold FULL JOIN settled USING (company_id, transaction_id)
WHERE company_id IS NOT NULL AND transaction_id IS NOT NULL
