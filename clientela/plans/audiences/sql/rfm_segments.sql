-- A score counts the quintile cut points that a value exceeds; for recency the scale is reversed.
WITH customers AS (
    SELECT id, (DATE '2026-02-28' - max(transaction_date))::INTEGER AS recency_days,
        count(DISTINCT ticket) AS tickets, sum(gross)::DECIMAL(18, 2) AS amount
    FROM year_lines GROUP BY id
), sorted AS (
    SELECT count(*) AS n, list(recency_days ORDER BY recency_days) AS recencies,
        list(tickets ORDER BY tickets) AS frequencies, list(amount ORDER BY amount) AS amounts
    FROM customers
), cuts AS (
    SELECT (n * k + 4) // 5 AS position, recencies[position] AS r, frequencies[position] AS f, amounts[position] AS m
    FROM sorted, range(1, 5) AS fifths(k)
)
SELECT id, recency_days, tickets, amount,
    (5 - count(*) FILTER (recency_days > r))::INTEGER AS r_score,
    (1 + count(*) FILTER (tickets > f))::INTEGER AS f_score,
    (1 + count(*) FILTER (amount > m))::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM customers, cuts GROUP BY id, recency_days, tickets, amount
