-- Each company's ten stores with the greatest change, in either direction, in the last closed month.
WITH anchor AS (
    SELECT (date_trunc('month', max(transaction_date) + 1) - INTERVAL 1 MONTH)::DATE AS anchor_month FROM lines
), stores AS (
    SELECT company_id, place_id, anchor_month,
        sum(if(month_start = anchor_month, net, 0))::DECIMAL(18, 2) AS amount,
        sum(if(month_start = anchor_month - INTERVAL 1 MONTH, net, 0))::DECIMAL(18, 2) AS amount_prev_month,
        (amount - amount_prev_month)::DECIMAL(18, 2) AS change
    FROM lines, anchor WHERE place_id IS NOT NULL GROUP BY company_id, place_id, anchor_month
)
SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY abs(change) DESC, place_id)::INTEGER AS mover_rank
FROM stores WHERE change <> 0 QUALIFY mover_rank <= 10
