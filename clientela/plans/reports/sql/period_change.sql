-- The last closed month against the month and the year before it.
WITH anchor AS (
    SELECT (date_trunc('month', max(transaction_date) + 1) - INTERVAL 1 MONTH)::DATE AS anchor_month FROM lines
), sums AS (
    SELECT company_id, business_unit, anchor_month,
        (sum(net) FILTER (month_start = anchor_month))::DECIMAL(18, 2) AS amount,
        (sum(net) FILTER (month_start = anchor_month - INTERVAL 1 MONTH))::DECIMAL(18, 2) AS amount_prev_month,
        (sum(net) FILTER (month_start = anchor_month - INTERVAL 1 YEAR))::DECIMAL(18, 2) AS amount_prev_year
    FROM lines, anchor GROUP BY ALL
)
SELECT *, 100 * (amount - amount_prev_month) / nullif(amount_prev_month, 0) AS mom_pct,
    100 * (amount - amount_prev_year) / nullif(amount_prev_year, 0) AS yoy_pct,
    if(amount IS NULL, NULL, rank() OVER (PARTITION BY company_id ORDER BY amount DESC))::INTEGER AS sales_rank
FROM sums
