-- The year's paying customers of each company, and those who used a card or the group's own.
SELECT company_id, count(DISTINCT id) AS customers, count(DISTINCT id) FILTER (by_card) AS card_customers,
    count(DISTINCT id) FILTER (by_own_card) AS own_card_customers,
    100 * card_customers / customers AS card_pct, 100 * own_card_customers / customers AS own_card_pct
FROM payments
WHERE id IS NOT NULL AND company_id IS NOT NULL AND payment_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28'
GROUP BY company_id
