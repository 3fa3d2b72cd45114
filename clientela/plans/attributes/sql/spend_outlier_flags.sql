-- Yearly spend against the mean of the company's customers.
WITH yearly AS (
    SELECT company_id, id, sum(gross)::DECIMAL(18, 2) AS amount FROM year_lines GROUP BY ALL
)
SELECT *, avg(amount) OVER company AS company_mean, amount / nullif(company_mean, 0) AS times_mean,
    amount * count(*) OVER company > 10 * sum(amount) OVER company AS is_outlier
FROM yearly WINDOW company AS (PARTITION BY company_id)
