-- Sales without returns by company, day and channel.
SELECT company_id, transaction_date, channel_class, count(DISTINCT ticket) AS tickets,
    count(DISTINCT id) AS customers, sum(net)::DECIMAL(18, 2) AS amount,
    sum(coalesce(read_dsct_amount, 0))::DECIMAL(18, 2) AS discount, amount / nullif(tickets, 0) AS avg_ticket
FROM lines WHERE is_sale GROUP BY 1, 2, 3
