-- Each product's monthly sums of the last year, summarized and set against the year before.
WITH series AS (
    SELECT company_id, product_item_id, month_start, sum(net)::DECIMAL(18, 2) AS amount
    FROM year_lines WHERE product_item_id IS NOT NULL GROUP BY ALL
), year_before AS (
    SELECT company_id, product_item_id, sum(net)::DECIMAL(18, 2) AS total_prior
    FROM lines WHERE transaction_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28' GROUP BY ALL
)
SELECT company_id, product_item_id, sum(amount)::DECIMAL(18, 2) AS total, total_prior,
    100 * (total - total_prior) / nullif(total_prior, 0) AS change_pct,
    first(month_start ORDER BY amount DESC, month_start) AS best_month, max(amount) AS best_amount,
    first(month_start ORDER BY amount, month_start) AS worst_month, min(amount) AS worst_amount,
    CASE sign(arg_max(amount, month_start) - arg_min(amount, month_start))
        WHEN 1 THEN 'creciente' WHEN -1 THEN 'decreciente' ELSE 'estable' END AS trend
FROM series LEFT JOIN year_before USING (company_id, product_item_id)
GROUP BY company_id, product_item_id, total_prior
