-- Monthly figures per business, built up from each customer's own.
WITH customers AS (
    SELECT month_start, company_group, sum(gross) AS spent, count(DISTINCT ticket) AS visits,
        sum(if(channel_class = 'DIGITAL', gross, 0)) AS online
    FROM lines WHERE company_group IS NOT NULL GROUP BY month_start, company_group, id
)
SELECT month_start, company_group, sum(spent)::DECIMAL(18, 2) AS amount,
    sum(spent - online)::DECIMAL(18, 2) AS store_amount, sum(online)::DECIMAL(18, 2) AS digital_amount,
    100 * digital_amount / nullif(amount, 0) AS digital_pct, sum(visits)::BIGINT AS tickets,
    count(*) FILTER (visits > 0) AS active_customers, amount / nullif(tickets, 0) AS avg_ticket,
    avg(spent / nullif(visits, 0)) AS avg_customer_ticket
FROM customers GROUP BY month_start, company_group
