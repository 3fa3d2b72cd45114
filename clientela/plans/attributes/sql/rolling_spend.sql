-- Spend per customer, business and window, from the lines dated in that window.
WITH sized AS (
    SELECT *, if(ticket IS NULL, NULL, sum(gross) OVER (PARTITION BY id, ticket, window_months)) AS ticket_amount
    FROM year_lines JOIN windows ON transaction_date >= window_start WHERE company_group IS NOT NULL
)
SELECT id, company_group, window_months, sum(gross)::DECIMAL(18, 2) AS amount,
    count(DISTINCT ticket) AS tickets, count(DISTINCT transaction_date) AS active_days,
    amount / window_months AS monthly_avg, (amount > 0)::INTEGER AS bought,
    amount / nullif(tickets, 0) AS avg_ticket,
    min(ticket_amount)::DECIMAL(18, 2) AS min_ticket, max(ticket_amount)::DECIMAL(18, 2) AS max_ticket,
    (DATE '2026-02-28' - max(transaction_date))::INTEGER AS recency
FROM sized GROUP BY id, company_group, window_months
