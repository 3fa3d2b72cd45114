-- Seven checks on the monthly amount per store, and the worst of their statuses.
WITH result AS (
    SELECT month_start, company_id, place_id, sum(net) AS amount FROM lines GROUP BY ALL
), changes AS (
    SELECT coalesce(sum(amount) FILTER (month_start = DATE '2026-02-01'), 0) AS now,
        sum(amount) FILTER (month_start = DATE '2025-02-01') AS earlier
    FROM result GROUP BY company_id HAVING earlier > 0
), checks(check_name, observed, warns, fails) AS (
    SELECT 'size', count(*) AS n,
        5 * abs(n - 27 * count(DISTINCT [company_id, place_id])) > 27 * count(DISTINCT [company_id, place_id]), n = 0
    FROM result
    UNION ALL SELECT 'periods', 27 - count(DISTINCT month_start) AS n, n > 0, n > 13
    FROM result WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2026-03-01'
    UNION ALL SELECT 'dimensions', 5 - count(DISTINCT company_id) AS n, n > 0, false
    FROM result WHERE company_id IN ('010', '011', '024', '025', '048')
    UNION ALL SELECT 'nulls', count(*) - count(place_id) AS n, n > 0, 20 * n > count(*) FROM result
    UNION ALL SELECT 'outliers', count(*) AS n, n > 0, false
    FROM result WHERE amount * (SELECT count(*) FROM result) > 10 * (SELECT sum(amount) FROM result)
    UNION ALL SELECT 'change', count(*) FILTER (2 * now <= earlier OR now >= 4 * earlier) AS n, n > 0,
        bool_or(10 * now < earlier OR now > 11 * earlier)
    FROM changes
    UNION ALL SELECT 'freshness', DATE '2026-03-15' - max(transaction_date) AS n, n > 7, n > 30 OR n IS NULL
    FROM ticket_lines
)
SELECT check_name, observed, CASE WHEN fails THEN 'FAIL' WHEN warns THEN 'WARN' ELSE 'PASS' END AS status
FROM (FROM checks UNION ALL SELECT 'verdict', NULL, bool_or(warns), bool_or(fails) FROM checks)
