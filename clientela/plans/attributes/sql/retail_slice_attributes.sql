-- Each line counts once under its division and once under its business unit, in every window that holds it.
WITH sliced AS (
    SELECT id, company_id, slice_kind,
        coalesce(
            nullif(nullif(upper(trim(if(slice_kind = 'category', jq1_value, business_unit), ' ')), ''), '-'), 'NO DEFINIDO'
        ) AS slice_name,
        window_months, transaction_id, transaction_date, gross
    FROM year_lines LEFT JOIN products USING (company_id, product_item_id)
    JOIN windows ON transaction_date >= window_start, unnest(['category', 'business_unit']) AS kinds(slice_kind)
), totalled AS (
    SELECT *, if(transaction_id IS NULL, NULL, sum(gross) OVER ticket) AS ticket_total FROM sliced
    WINDOW ticket AS (PARTITION BY id, company_id, slice_kind, slice_name, window_months, transaction_id)
)
SELECT id, company_id, slice_kind, slice_name, window_months, sum(gross)::DECIMAL(18, 2) AS amount,
    count(DISTINCT transaction_id) AS tickets, count(DISTINCT transaction_date) AS active_days,
    amount / nullif(tickets, 0) AS avg_ticket,
    min(ticket_total)::DECIMAL(18, 2) AS amount_min, max(ticket_total)::DECIMAL(18, 2) AS amount_max
FROM totalled GROUP BY id, company_id, slice_kind, slice_name, window_months
