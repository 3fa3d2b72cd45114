-- As many of the last closed months as also have a counterpart a year earlier.
WITH span AS (
    SELECT (date_trunc('month', max(transaction_date) + 1) - INTERVAL 1 MONTH)::DATE AS anchor_month,
        least(12, date_diff('month', min(month_start), anchor_month) - 11)::INTEGER AS window_months
    FROM terminal_payments
), aged AS (
    SELECT *, date_diff('month', month_start, anchor_month) AS age
    FROM terminal_payments LEFT JOIN merchants USING (commerce_id), span WHERE window_months >= 1
)
SELECT segment, window_months, (sum(paid) FILTER (age >= 0 AND age < window_months))::DECIMAL(18, 2) AS amount,
    (sum(paid) FILTER (age >= 12 AND age < 12 + window_months))::DECIMAL(18, 2) AS amount_prev_year,
    100 * (amount - amount_prev_year) / nullif(amount_prev_year, 0) AS yoy_pct
FROM aged GROUP BY segment, window_months
