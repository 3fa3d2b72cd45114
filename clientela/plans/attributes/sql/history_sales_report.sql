-- What the history must add up to, taken from the lines themselves.
SELECT month_start, company_group, sum(gross)::DECIMAL(18, 2) AS amount,
    coalesce(sum(gross) FILTER (channel_class <> 'DIGITAL'), 0)::DECIMAL(18, 2) AS store_amount,
    coalesce(sum(gross) FILTER (channel_class = 'DIGITAL'), 0)::DECIMAL(18, 2) AS digital_amount,
    count(DISTINCT (id, ticket)) FILTER (ticket IS NOT NULL) AS tickets,
    count(DISTINCT id) FILTER (ticket IS NOT NULL) AS active_customers,
    amount / nullif(tickets, 0) AS avg_ticket
FROM lines WHERE company_group IS NOT NULL AND month_start BETWEEN DATE '2024-01-01' AND DATE '2026-02-01'
GROUP BY month_start, company_group
