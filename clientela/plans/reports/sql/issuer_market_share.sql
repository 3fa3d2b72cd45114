-- Each bank's and card type's percentage of the month's terminal payments.
SELECT month_start, bank, payment_card_type, count(*) AS payments, count(DISTINCT id) AS customers,
    sum(paid)::DECIMAL(18, 2) AS amount,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS payments_pct
FROM terminal_payments GROUP BY month_start, bank, payment_card_type
