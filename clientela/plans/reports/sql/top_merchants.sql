-- Each month's twenty merchants with the greatest sales.
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY sum(paid) DESC, commerce_id)::INTEGER AS merchant_rank,
    commerce_id, min(business_description) AS business_description, sum(paid)::DECIMAL(18, 2) AS amount,
    count(*) AS payments, count(DISTINCT id) AS customers
FROM terminal_payments WHERE transaction_type = 'VENTA' AND commerce_id IS NOT NULL
GROUP BY month_start, commerce_id QUALIFY merchant_rank <= 20
