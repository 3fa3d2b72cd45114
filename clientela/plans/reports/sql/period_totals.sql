-- Sums over the standard periods that end with the last closed month.
WITH anchor AS (
    SELECT (date_trunc('month', max(transaction_date) + 1) - INTERVAL 1 MONTH)::DATE AS anchor_month FROM lines
), aged AS (
    SELECT *, date_diff('month', month_start, anchor_month) AS months_ago,
        date_diff('quarter', month_start, anchor_month) AS quarters_ago,
        year(anchor_month) - year(month_start) AS years_ago
    FROM lines, anchor
), sums AS (
    SELECT company_id, channel_class, anchor_month,
        sum(net) FILTER (months_ago = 0) AS amount_1m,
        sum(net) FILTER (months_ago BETWEEN 0 AND 2) AS amount_3m,
        sum(net) FILTER (months_ago BETWEEN 0 AND 11) AS amount_12m,
        sum(net) FILTER (months_ago >= 0 AND quarters_ago = 0) AS amount_qtd,
        sum(net) FILTER (months_ago >= 0 AND years_ago = 0) AS amount_ytd,
        sum(net) FILTER (quarters_ago = 1) AS amount_prev_quarter,
        sum(net) FILTER (months_ago >= 12 AND years_ago = 1) AS amount_prev_ytd
    FROM aged GROUP BY ALL
)
SELECT company_id, channel_class, anchor_month, COLUMNS('^amount_')::DECIMAL(18, 2),
    100 * (amount_ytd - amount_prev_ytd) / nullif(amount_prev_ytd, 0) AS ytd_pct
FROM sums
