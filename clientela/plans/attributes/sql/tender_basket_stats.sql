-- Statistics over what each customer paid towards one ticket with one tender.
WITH baskets AS (
    SELECT id,
        CASE WHEN by_card THEN 'card' WHEN payment_tender_class IN ('CASH', 'WALLET')
            THEN lower(payment_tender_class) ELSE 'other' END AS tender,
        sum(paid)::DECIMAL(18, 2) AS amount
    FROM payments
    WHERE payment_date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28'
        AND id IS NOT NULL AND company_id IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY id, tender, company_id, transaction_id
)
SELECT id, tender, count(*) AS baskets, avg(amount) AS avg_paid, min(amount) AS min_paid, max(amount) AS max_paid
FROM baskets GROUP BY ALL
