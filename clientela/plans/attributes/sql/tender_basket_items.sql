-- Each basket of a window, once under every tender of its ticket.
WITH baskets AS (
    SELECT id, company_id, transaction_id, window_months, sum(coalesce(read_quantity, 0))::DECIMAL(18, 2) AS items
    FROM year_lines JOIN windows ON transaction_date >= window_start WHERE is_sale GROUP BY ALL
)
SELECT id, payment_tender_class, window_months, count(*) AS baskets,
    avg(items) AS avg_items, min(items) AS min_items, max(items) AS max_items
FROM baskets
JOIN (SELECT DISTINCT company_id, transaction_id, payment_tender_class FROM payments) USING (company_id, transaction_id)
GROUP BY ALL
