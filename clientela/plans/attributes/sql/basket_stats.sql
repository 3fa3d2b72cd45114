-- Statistics over each customer's baskets, not over their lines.
WITH baskets AS (
    SELECT id, channel_class, sum(gross)::DECIMAL(18, 2) AS amount,
        sum(coalesce(read_quantity, 0))::DECIMAL(18, 2) AS items
    FROM year_lines WHERE is_sale AND ticket IS NOT NULL GROUP BY id, channel_class, ticket
)
SELECT id, channel_class, count(*) AS baskets,
    avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    avg(items) AS avg_items, min(items) AS min_items, max(items) AS max_items
FROM baskets GROUP BY ALL
