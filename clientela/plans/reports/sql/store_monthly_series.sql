-- Each store's months with sales, in order.
WITH monthly AS (
    SELECT company_id, place_id, month_start, sum(net)::DECIMAL(18, 2) AS amount
    FROM lines WHERE place_id IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(amount) OVER store)::DECIMAL(18, 2) AS running_total,
    avg(amount) OVER (store ROWS 2 PRECEDING) AS moving_avg,
    lag(amount) OVER store AS previous_amount, lead(amount) OVER store AS next_amount,
    date_diff('month', lag(month_start) OVER store, month_start)::INTEGER AS months_since_previous
FROM monthly WINDOW store AS (PARTITION BY company_id, place_id ORDER BY month_start)
