-- Three or more card payments in a month, none of them with the group's own card.
SELECT date_trunc('month', payment_date)::DATE AS month_start, id, count(*) AS card_payments,
    sum(paid)::DECIMAL(18, 2) AS paid
FROM payments WHERE by_card AND id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3 AND NOT bool_or(by_own_card)
