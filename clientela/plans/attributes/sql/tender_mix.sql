-- Each tender's percentage of what a customer paid to a company in a window.
WITH sums AS (
    SELECT id, company_id, window_months, sum(paid) AS whole, sum(if(by_card, paid, 0)) AS card,
        sum(if(payment_tender_class = 'CASH', paid, 0)) AS cash,
        sum(if(payment_tender_class = 'WALLET', paid, 0)) AS wallet,
        whole - card - cash - wallet AS other, sum(if(by_own_card, paid, 0)) AS own_bank
    FROM payments JOIN windows ON payment_date BETWEEN window_start AND DATE '2026-02-28'
    WHERE id IS NOT NULL AND company_id IS NOT NULL GROUP BY id, company_id, window_months
)
SELECT id, company_id, window_months, whole::DECIMAL(18, 2) AS paid,
    100 * COLUMNS('^(card|cash|wallet|other|own_bank)$') / nullif(whole, 0) AS '\1_pct'
FROM sums
